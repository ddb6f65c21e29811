-- Baskets and payments with equal invoice, no time condition.
SELECT b.invoice_number, b.sale_datetime_ltz, b.sale_timestamp_epoc, b.store, b.clerk,
       b.terminal_point, b.basket_items, b.nett, b.vat, b.total,
       p.fin_transaction_id, p.pay_datetime_ltz, p.pay_timestamp_epoc, p.paid
FROM pos_baskets b
JOIN pos_payments p ON b.invoice_number = p.invoice_number
