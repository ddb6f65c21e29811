-- Count and exact total of completed sales per store, terminal and 300-second window of sale time.
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
                 THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_baskets
), sales AS (
  SELECT b.*, greatest(b.record_ts, p.record_ts) AS sale_record_ts,
         CAST(floor(b.ms / 1000) AS BIGINT) AS sale_sec
  FROM b JOIN pos_payments p
    ON b.invoice_number = p.invoice_number
   AND p.record_ts BETWEEN b.record_ts - INTERVAL 7 DAY AND b.record_ts + INTERVAL 7 DAY
)
SELECT store.id AS store_id, terminal_point, make_timestamp((CAST(floor((sale_sec - 0) / 300) AS BIGINT) * 300 + 0) * 1000000) AS window_start, make_timestamp(((CAST(floor((sale_sec - 0) / 300) AS BIGINT) * 300 + 0) + 300) * 1000000) AS window_end,
       count(*) AS sales_per_terminal, CAST(sum(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS total_per_terminal
FROM sales WHERE sale_sec IS NOT NULL
GROUP BY ALL
