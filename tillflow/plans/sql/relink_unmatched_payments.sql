-- Payments without a basket of exactly their number, and baskets equal but for case and outer spaces.
WITH b AS (
  SELECT DISTINCT invoice_number AS basket_invoice,
         translate(trim(invoice_number, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
  FROM pos_baskets WHERE invoice_number IS NOT NULL
)
SELECT p.invoice_number, fin_transaction_id, paid, record_ts, b.basket_invoice
FROM pos_payments p
LEFT JOIN b ON b.plain <> ''
 AND b.plain = translate(trim(p.invoice_number, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE p.invoice_number IS NULL OR p.invoice_number NOT IN (SELECT basket_invoice FROM b)
