-- Completed sales per store id and 300-second window of record time.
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
SELECT store.id AS store_id, store.id AS storeid, make_timestamp((CAST(floor((CAST(floor(epoch(sale_record_ts)) AS BIGINT) - 0) / 300) AS BIGINT) * 300 + 0) * 1000000) AS window_start, make_timestamp(((CAST(floor((CAST(floor(epoch(sale_record_ts)) AS BIGINT) - 0) / 300) AS BIGINT) * 300 + 0) + 300) * 1000000) AS window_end,
       count(*) AS sales_per_store
FROM sales
GROUP BY ALL
