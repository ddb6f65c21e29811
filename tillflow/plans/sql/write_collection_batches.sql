-- Every basket row, inserted as it is: the stored collection equals the basket columns.
SELECT invoice_number, sale_datetime_ltz, sale_timestamp_epoc, store, clerk, terminal_point,
       basket_items, nett, vat, total
FROM pos_baskets
