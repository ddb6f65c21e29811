-- Sold lines per brand per window of sale time (86400 s, starting 79200 s after midnight UTC).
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
), lines AS (
  SELECT sale_sec, unnest(basket_items) AS it FROM sales WHERE sale_sec IS NOT NULL
)
SELECT it.brand AS brand, make_timestamp((CAST(floor((sale_sec - 79200) / 86400) AS BIGINT) * 86400 + 79200) * 1000000) AS window_start, make_timestamp(((CAST(floor((sale_sec - 79200) / 86400) AS BIGINT) * 86400 + 79200) + 86400) * 1000000) AS window_end,
       count(*) AS line_count, CAST(sum(coalesce(it.quantity, 0)) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(it.price AS DECIMAL(18,2)) * it.quantity), 0) AS DOUBLE) AS nett_sales
FROM lines
GROUP BY ALL
