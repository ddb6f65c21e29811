-- Basket records whose 5-minute window of sale time ends at or before the greatest
-- sale time among records received strictly earlier.
WITH b AS (
  SELECT invoice_number, store.id AS store_id, record_ts,
         CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
              THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_baskets
), s AS (
  SELECT *, CAST(floor(ms / 1000) AS BIGINT) AS sec FROM b WHERE ms IS NOT NULL
), w AS (
  SELECT *, max(sec) OVER (ORDER BY record_ts
              RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS wm
  FROM s
)
SELECT invoice_number, store_id, record_ts, make_timestamp(sec * 1000000) AS sale_ts,
       make_timestamp(wm * 1000000) AS watermark, wm - sec AS lateness_seconds
FROM w
WHERE (CAST(floor(sec / 300) AS BIGINT) * 300 + 300) <= wm
