-- Baskets and payments with equal invoice, paid in a later whole second than the sale.
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
                 THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_baskets
), p AS (
  SELECT *, CASE WHEN regexp_full_match(pay_timestamp_epoc, '-?[0-9]+')
                 THEN TRY_CAST(pay_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_payments
)
SELECT b.invoice_number, b.sale_datetime_ltz, b.sale_timestamp_epoc, b.store, b.clerk,
       b.terminal_point, b.basket_items, b.nett, b.vat, b.total,
       p.fin_transaction_id, p.pay_datetime_ltz, p.pay_timestamp_epoc, p.paid
FROM b JOIN p
  ON b.invoice_number = p.invoice_number
 AND floor(p.ms / 1000) > floor(b.ms / 1000)
