-- Count and exact total of sales paid in a later second, per store, terminal and 300-second window.
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
                 THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_baskets
), p AS (
  SELECT *, CASE WHEN regexp_full_match(pay_timestamp_epoc, '-?[0-9]+')
                 THEN TRY_CAST(pay_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_payments
), sales AS (
  SELECT b.*, CAST(floor(b.ms / 1000) AS BIGINT) AS sale_sec
  FROM b JOIN p
    ON b.invoice_number = p.invoice_number
   AND floor(p.ms / 1000) > floor(b.ms / 1000)
)
SELECT store.id AS store_id, terminal_point, make_timestamp((CAST(floor((sale_sec - 0) / 300) AS BIGINT) * 300 + 0) * 1000000) AS window_start, make_timestamp(((CAST(floor((sale_sec - 0) / 300) AS BIGINT) * 300 + 0) + 300) * 1000000) AS window_end,
       count(*) AS sales_per_terminal, CAST(sum(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS total_per_terminal
FROM sales WHERE sale_sec IS NOT NULL
GROUP BY ALL
