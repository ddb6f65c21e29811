-- Per store and local day (+02:00): basket lines with a product id, and distinct (id, name) products.
WITH b AS (
  SELECT store.id AS store_id, basket_items,
         CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
              THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_baskets
), l AS (
  SELECT store_id, CAST(make_timestamp((ms + 7200000) * 1000) AS DATE) AS local_day,
         unnest(basket_items) AS it
  FROM b WHERE ms IS NOT NULL
)
SELECT store_id, local_day, count(*) AS lines, count(DISTINCT (it.id, it.name)) AS products_approx
FROM l WHERE it.id IS NOT NULL
GROUP BY ALL
