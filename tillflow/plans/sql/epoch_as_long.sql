-- Baskets with the sale epoch text replaced by BIGINT.
SELECT invoice_number, sale_datetime_ltz, store, clerk, terminal_point, basket_items, nett, vat, total,
       CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
            THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS sale_epoc_bigint
FROM pos_baskets
