-- One row per basket line with its 0-based position, whole-second sale time and amount.
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
                 THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_baskets
), l AS (
  SELECT invoice_number, store.id AS store_id, ms,
         unnest(basket_items) AS it, unnest(range(len(basket_items))) AS line_no
  FROM b
)
SELECT invoice_number, store_id, CAST(line_no AS INTEGER) AS line_no,
       make_timestamp(CAST(floor(ms / 1000) AS BIGINT) * 1000000) AS sale_ts,
       it.id AS product_id, it.name AS product_name, it.brand AS brand, it.category AS category,
       it.price AS price, it.quantity AS quantity, it.price * it.quantity AS amount
FROM l
