-- Completed sales and exact totals per clerk id per local (+02:00) day of whole-second sale time,
-- with listed = whether the clerk id is in the clerk list (NULL when the sale has no clerk).
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
                 THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_baskets
), sales AS (
  SELECT b.clerk.id AS clerk_id, b.total, CAST(floor(b.ms / 1000) AS BIGINT) AS sec
  FROM b JOIN pos_payments p
    ON b.invoice_number = p.invoice_number
   AND p.record_ts BETWEEN b.record_ts - INTERVAL 7 DAY AND b.record_ts + INTERVAL 7 DAY
  WHERE b.ms IS NOT NULL
), g AS (
  SELECT clerk_id, CAST(floor((sec - 79200) / 86400) AS BIGINT) * 86400 + 79200 AS start_sec,
         count(*) AS sales, CAST(sum(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS total
  FROM sales GROUP BY ALL
)
SELECT clerk_id, make_timestamp(start_sec * 1000000) AS window_start,
       make_timestamp((start_sec + 86400) * 1000000) AS window_end, sales, total,
       CASE WHEN clerk_id IS NULL THEN NULL ELSE clerk_id IN (SELECT id FROM pos_clerks) END AS listed
FROM g
