-- Invoice, UTC sale time text, store and clerk names and ids.
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
                 THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_baskets
)
SELECT invoice_number, strftime(make_timestamp(ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS sale_time_text,
       store.name AS store_name, store.id AS store_id, clerk.name AS clerk_name, clerk.id AS clerk_id
FROM b
