-- Payments with the epoch text replaced by BIGINT.
SELECT invoice_number, fin_transaction_id, pay_datetime_ltz,
       CASE WHEN regexp_full_match(pay_timestamp_epoc, '-?[0-9]+')
            THEN TRY_CAST(pay_timestamp_epoc AS BIGINT) END AS pay_epoc_bigint,
       paid
FROM pos_payments
