-- Per invoice: first basket's total, distinct payments and their exact sum, and a status.
WITH b AS (
  SELECT invoice_number, arg_min(total, (record_ts, total)) AS basket_total
  FROM pos_baskets WHERE invoice_number IS NOT NULL GROUP BY invoice_number
), p AS (
  SELECT invoice_number, count(*) AS payment_count,
         coalesce(sum(CAST(paid AS DECIMAL(18,2))), 0) AS paid_cents
  FROM (SELECT DISTINCT * FROM pos_payments WHERE invoice_number IS NOT NULL) d
  GROUP BY invoice_number
)
SELECT coalesce(b.invoice_number, p.invoice_number) AS invoice_number, b.basket_total,
       coalesce(p.payment_count, 0) AS payment_count,
       CAST(coalesce(p.paid_cents, 0) AS DOUBLE) AS paid_sum,
       CASE WHEN b.invoice_number IS NULL THEN 'orphan'
            WHEN p.invoice_number IS NULL THEN 'unpaid'
            WHEN coalesce(p.paid_cents, 0) = CAST(b.basket_total AS DECIMAL(18,2)) THEN 'paid'
            WHEN coalesce(p.paid_cents, 0) < CAST(b.basket_total AS DECIMAL(18,2)) THEN 'short'
            ELSE 'over' END AS status
FROM b FULL OUTER JOIN p ON b.invoice_number = p.invoice_number
