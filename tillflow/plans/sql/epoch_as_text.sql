-- Payments with the epoch text replaced by UTC text yyyy-MM-ddTHH:mm:ss.SSS.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(pay_timestamp_epoc, '-?[0-9]+')
                 THEN TRY_CAST(pay_timestamp_epoc AS BIGINT) END AS ms
  FROM pos_payments
)
SELECT invoice_number, pay_datetime_ltz, paid, fin_transaction_id,
       strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') AS pay_timestamp_str
FROM p
