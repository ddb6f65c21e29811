-- Uploaded invoices with at least two different contents, and the columns that changed.
WITH rows AS (
  SELECT * FROM pos_uploads WHERE invoice_number IS NOT NULL
)
SELECT invoice_number, count(*) AS copies,
       count(DISTINCT {'a': sale_datetime_ltz, 'b': sale_timestamp_epoc, 'c': store, 'd': clerk, 'e': terminal_point,
                       'f': basket_items, 'g': nett, 'h': vat, 'i': total}) AS versions,
       min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts,
       list_filter([
         CASE WHEN count(DISTINCT {'v': sale_datetime_ltz}) > 1 THEN 'sale_datetime_ltz' END,
         CASE WHEN count(DISTINCT {'v': sale_timestamp_epoc}) > 1 THEN 'sale_timestamp_epoc' END,
         CASE WHEN count(DISTINCT {'v': store}) > 1 THEN 'store' END,
         CASE WHEN count(DISTINCT {'v': clerk}) > 1 THEN 'clerk' END,
         CASE WHEN count(DISTINCT {'v': terminal_point}) > 1 THEN 'terminal_point' END,
         CASE WHEN count(DISTINCT {'v': basket_items}) > 1 THEN 'basket_items' END,
         CASE WHEN count(DISTINCT {'v': nett}) > 1 THEN 'nett' END,
         CASE WHEN count(DISTINCT {'v': vat}) > 1 THEN 'vat' END,
         CASE WHEN count(DISTINCT {'v': total}) > 1 THEN 'total' END
       ], lambda x: x IS NOT NULL) AS changed_columns
FROM rows GROUP BY invoice_number HAVING versions > 1
