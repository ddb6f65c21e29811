-- Hourly sales per store, terminal, brand and product; store hours are of record time, the others of sale time.
WITH sales AS (
  SELECT b.*, make_timestamp(CAST(floor(epoch(greatest(b.record_ts, p.record_ts)) / 3600) AS BIGINT) * 3600000000) AS record_hour,
         make_timestamp(CAST(floor(CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
                                        THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END / 3600000) AS BIGINT) * 3600000000) AS sale_hour
  FROM pos_baskets b JOIN pos_payments p
    ON b.invoice_number = p.invoice_number
   AND p.record_ts BETWEEN b.record_ts - INTERVAL 7 DAY AND b.record_ts + INTERVAL 7 DAY
), lines AS (
  SELECT sale_hour, unnest(basket_items) AS item FROM sales WHERE sale_hour IS NOT NULL
)
SELECT 'store' AS collection, store.id AS store_id, NULL AS terminal_point, NULL AS brand, NULL AS product_id, NULL AS product_name,
       record_hour AS window_start, count(*) AS sales, NULL AS amount
FROM sales GROUP BY ALL
UNION ALL
SELECT 'terminal', store.id, terminal_point, NULL, NULL, NULL, sale_hour, count(*), CAST(sum(CAST(total AS DECIMAL(18, 2))) AS DOUBLE)
FROM sales WHERE sale_hour IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'brand', NULL, NULL, item.brand, NULL, NULL, sale_hour, count(*),
       CAST(coalesce(sum(CAST(item.price AS DECIMAL(18, 2)) * item.quantity), 0) AS DOUBLE)
FROM lines GROUP BY ALL
UNION ALL
SELECT 'product', NULL, NULL, NULL, item.id, item.name, sale_hour, count(*),
       CAST(coalesce(sum(CAST(item.price AS DECIMAL(18, 2)) * item.quantity), 0) AS DOUBLE)
FROM lines GROUP BY ALL
