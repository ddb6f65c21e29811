-- Runs of each clerk's sales with less than two hours between them.
WITH rows AS (
  SELECT invoice_number, clerk.id AS clerk_id, store.id AS store_id,
         CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+') THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM (SELECT * FROM pos_baskets UNION ALL BY NAME SELECT * FROM pos_uploads)
), sales AS (
  SELECT DISTINCT * FROM rows WHERE clerk_id IS NOT NULL AND ms IS NOT NULL
), gaps AS (
  SELECT *, coalesce(ms - lag(ms) OVER w >= 7200000, true) AS new FROM sales WINDOW w AS (PARTITION BY clerk_id ORDER BY ms)
), numbered AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY clerk_id ORDER BY ms ROWS UNBOUNDED PRECEDING) AS shift FROM gaps
)
SELECT clerk_id, make_timestamp(min(ms) * 1000) AS shift_start, make_timestamp(max(ms) * 1000) AS shift_end,
       count(*) AS sales, coalesce(list_sort(list(DISTINCT store_id) FILTER (store_id IS NOT NULL)), []) AS stores
FROM numbered GROUP BY clerk_id, shift
