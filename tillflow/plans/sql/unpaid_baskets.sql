-- Basket records with no payment of equal invoice within seven days of record time.
SELECT b.invoice_number, b.store.id AS store_id, b.terminal_point, b.total, b.record_ts
FROM pos_baskets b
WHERE NOT EXISTS (
  SELECT 1 FROM pos_payments p
  WHERE p.invoice_number = b.invoice_number
    AND p.record_ts BETWEEN b.record_ts - INTERVAL 7 DAY AND b.record_ts + INTERVAL 7 DAY
)
