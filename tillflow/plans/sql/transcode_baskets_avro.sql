-- Every basket row with the sale epoch as BIGINT added.
SELECT *, CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
               THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS sales_epoc_bigint
FROM pos_baskets
