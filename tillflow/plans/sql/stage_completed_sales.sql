-- The staged completed sales: pairs within seven days of record time, with whole-second sale time.
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(sale_timestamp_epoc, '-?[0-9]+')
                 THEN TRY_CAST(sale_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_baskets
)
SELECT b.invoice_number, b.sale_datetime_ltz, b.sale_timestamp_epoc, b.store, b.clerk,
       b.terminal_point, b.basket_items, b.nett, b.vat, b.total,
       p.invoice_number AS inv_number, p.fin_transaction_id, p.pay_datetime_ltz,
       p.pay_timestamp_epoc, p.paid,
       greatest(b.record_ts, p.record_ts) AS record_ts,
       make_timestamp(CAST(floor(b.ms / 1000) AS BIGINT) * 1000000) AS sale_ts
FROM b
JOIN pos_payments p
  ON b.invoice_number = p.invoice_number
 AND p.record_ts BETWEEN b.record_ts - INTERVAL 7 DAY AND b.record_ts + INTERVAL 7 DAY
