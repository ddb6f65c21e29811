-- Sale epoch text as a timestamp cut to the whole second at or before it.
WITH b AS (
  SELECT invoice_number, sale_timestamp_epoc,
         CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
              THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_baskets
)
SELECT invoice_number, sale_timestamp_epoc,
       make_timestamp(CAST(floor(ms / 1000) AS BIGINT) * 1000000) AS sale_ts
FROM b
