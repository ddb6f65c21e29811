-- Baskets whose stored amounts differ by more than 0.005 from those recomputed at 14%.
WITH s AS (
  SELECT *,
         coalesce(list_reduce(list_prepend(0.0::DOUBLE,
                  list_transform(basket_items, lambda x: coalesce(x.price * x.quantity, 0.0::DOUBLE))),
                  lambda a, c: a + c), 0.0::DOUBLE) AS s
  FROM pos_baskets
), n AS (
  SELECT *, trunc(s * 100.0::DOUBLE + 0.5::DOUBLE * sign(s)) / 100.0::DOUBLE AS calc_nett FROM s
), v AS (
  SELECT *, trunc(calc_nett * 0.14::DOUBLE * 100.0::DOUBLE + 0.5::DOUBLE * sign(calc_nett * 0.14::DOUBLE)) / 100.0::DOUBLE AS calc_vat
  FROM n
), t AS (
  SELECT *, trunc((calc_nett + calc_vat) * 100.0::DOUBLE + 0.5::DOUBLE * sign(calc_nett + calc_vat)) / 100.0::DOUBLE AS calc_total
  FROM v
)
SELECT invoice_number, record_ts, nett, vat, total, calc_nett, calc_vat, calc_total
FROM t
WHERE NOT (abs(nett - calc_nett) <= 0.005 AND abs(vat - calc_vat) <= 0.005 AND abs(total - calc_total) <= 0.005)
