-- Open invoices of each store at the end of each trading day, by age of the sale.
WITH b AS (
  SELECT invoice_number, store.id AS store_id, total, record_ts,
         coalesce(CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+') THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END,
                  epoch_ms(record_ts)) AS ms
  FROM pos_baskets WHERE invoice_number IS NOT NULL
), sales AS (
  SELECT invoice_number, store_id, CAST(total AS DECIMAL(18, 2)) AS total,
         CAST(make_timestamp((ms + 7200000) * 1000) AS DATE) AS sold
  FROM b QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY record_ts, total, store_id, ms) = 1
), p AS (
  SELECT invoice_number, CAST(paid AS DECIMAL(18, 2)) AS paid,
         coalesce(CASE WHEN regexp_full_match(pay_timestamp_epoc, '-?[0-9]+') THEN TRY_CAST(pay_timestamp_epoc AS BIGINT) END,
                  epoch_ms(min(record_ts))) AS ms
  FROM pos_payments WHERE invoice_number IS NOT NULL
  GROUP BY invoice_number, pay_datetime_ltz, pay_timestamp_epoc, pos_payments.paid, fin_transaction_id
), paid AS (
  SELECT invoice_number, paid, CAST(make_timestamp((ms + 7200000) * 1000) AS DATE) AS day FROM p
), days AS (
  SELECT DISTINCT sold AS local_day FROM sales
), grid AS (
  SELECT store_id, local_day FROM (SELECT store_id, min(sold) AS opened FROM sales GROUP BY store_id), days WHERE local_day >= opened
), owed AS (
  SELECT s.store_id, d.local_day, s.sold, s.total - coalesce(sum(paid.paid), 0) AS owed
  FROM sales s JOIN days d ON d.local_day >= s.sold
  LEFT JOIN paid ON paid.invoice_number = s.invoice_number AND paid.day <= d.local_day
  GROUP BY s.invoice_number, s.store_id, d.local_day, s.sold, s.total
)
SELECT g.store_id, g.local_day, count(o.owed) AS open_invoices,
       CAST(coalesce(sum(o.owed) FILTER (g.local_day - o.sold = 0), 0) AS DOUBLE) AS owed_same_day,
       CAST(coalesce(sum(o.owed) FILTER (g.local_day - o.sold BETWEEN 1 AND 6), 0) AS DOUBLE) AS owed_under_week,
       CAST(coalesce(sum(o.owed) FILTER (g.local_day - o.sold >= 7), 0) AS DOUBLE) AS owed_older
FROM grid g LEFT JOIN owed o ON o.store_id IS NOT DISTINCT FROM g.store_id AND o.local_day = g.local_day AND o.owed > 0
GROUP BY g.store_id, g.local_day
