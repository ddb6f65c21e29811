-- Sale epoch text written as UTC text, yyyy-MM-dd HH:mm:ss.SSS.
WITH b AS (
  SELECT invoice_number, sale_timestamp_epoc,
         CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
              THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_baskets
)
SELECT invoice_number, sale_timestamp_epoc,
       strftime(make_timestamp(ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS sale_time_text
FROM b
