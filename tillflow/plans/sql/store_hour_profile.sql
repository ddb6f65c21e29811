-- Completed sales per store by local (+02:00) ISO weekday and hour of whole-second sale time:
-- count, exact total, and the exact average basket rounded half away from zero to cents.
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
                 THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_baskets
), sales AS (
  SELECT b.store.id AS store_id, b.total,
         make_timestamp((CAST(floor(b.ms / 1000) AS BIGINT) + 7200) * 1000000) AS local_ts
  FROM b JOIN pos_payments p
    ON b.invoice_number = p.invoice_number
   AND p.record_ts BETWEEN b.record_ts - INTERVAL 7 DAY AND b.record_ts + INTERVAL 7 DAY
  WHERE b.ms IS NOT NULL
), g AS (
  SELECT store_id, CAST(isodow(local_ts) AS INTEGER) AS local_weekday, CAST(hour(local_ts) AS INTEGER) AS local_hour,
         count(*) AS sales, sum(CAST(total AS DECIMAL(18,2))) AS t
  FROM sales GROUP BY ALL
), c AS (
  SELECT *, CAST(t * 100 AS BIGINT) AS cents FROM g
)
SELECT store_id, local_weekday, local_hour, sales, CAST(t AS DOUBLE) AS total,
       sign(cents) * ((abs(cents) * 2 + sales) // (2 * sales)) / 100.0 AS average_basket
FROM c
