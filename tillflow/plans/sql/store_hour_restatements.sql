-- Sales per store and UTC hour when the hour closed, and after all later records.
WITH records AS (
  SELECT DISTINCT ON (invoice_number, record_ts) invoice_number, record_ts, store.id AS store_id, total,
         CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
              THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_uploads WHERE invoice_number IS NOT NULL
), versions AS (
  SELECT *, make_timestamp(CAST(floor(ms / 3600000) AS BIGINT) * 3600000000) AS window_start,
         lead(record_ts) OVER (PARTITION BY invoice_number ORDER BY record_ts) AS replaced
  FROM records WHERE ms IS NOT NULL
), flags AS (
  SELECT *, replaced IS NULL AS final,
         record_ts < window_start + INTERVAL 1 HOUR
           AND (replaced IS NULL OR replaced >= window_start + INTERVAL 1 HOUR) AS first
  FROM versions
)
SELECT store_id, window_start,
       count(*) FILTER (first) AS first_sales,
       CAST(coalesce(sum(CAST(total AS DECIMAL(18, 2))) FILTER (first), 0) AS DOUBLE) AS first_total,
       count(*) FILTER (final) AS final_sales,
       CAST(coalesce(sum(CAST(total AS DECIMAL(18, 2))) FILTER (final), 0) AS DOUBLE) AS final_total
FROM flags WHERE first OR final GROUP BY ALL
