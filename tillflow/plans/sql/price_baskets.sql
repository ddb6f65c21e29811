-- nett, VAT at 14% and total from the lines, each rounded half away from zero in double.
WITH s AS (
  SELECT invoice_number,
         coalesce(list_reduce(list_prepend(0.0::DOUBLE,
                  list_transform(basket_items, lambda x: coalesce(x.price * x.quantity, 0.0::DOUBLE))),
                  lambda a, c: a + c), 0.0::DOUBLE) AS s
  FROM pos_baskets
), n AS (
  SELECT invoice_number, trunc(s * 100.0::DOUBLE + 0.5::DOUBLE * sign(s)) / 100.0::DOUBLE AS nett FROM s
), v AS (
  SELECT invoice_number, nett,
         trunc(nett * 0.14::DOUBLE * 100.0::DOUBLE + 0.5::DOUBLE * sign(nett * 0.14::DOUBLE)) / 100.0::DOUBLE AS vat
  FROM n
)
SELECT invoice_number, nett, vat,
       trunc((nett + vat) * 100.0::DOUBLE + 0.5::DOUBLE * sign(nett + vat)) / 100.0::DOUBLE AS total
FROM v
