-- Baskets with the epoch text replaced by UTC text yyyy-MM-ddTHH:mm:ss.SSS.
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
                 THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_baskets
)
SELECT invoice_number, sale_datetime_ltz, strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') AS sale_timestamp_str,
       terminal_point, nett, vat, total, store, clerk, basket_items
FROM b
