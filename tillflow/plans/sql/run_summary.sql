-- Span, size and rate of the run of basket records, from the sale epochs.
WITH b AS (
  SELECT CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
              THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_baskets
), a AS (SELECT min(ms) AS lo, max(ms) AS hi, count(*) AS n FROM b)
SELECT make_timestamp(lo * 1000) AS run_start, make_timestamp(hi * 1000) AS run_end,
       (hi - lo) / 1000.0 AS elapsed_seconds, n AS record_count,
       CASE WHEN hi - lo <> 0 THEN n / ((hi - lo) / 1000.0) END AS transactions_per_second
FROM a
