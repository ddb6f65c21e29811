-- Payment epoch text as BIGINT when it is an optional minus sign and digits.
SELECT invoice_number, pay_timestamp_epoc,
       CASE WHEN regexp_full_match(pay_timestamp_epoc, '-?[0-9]+')
            THEN TRY_CAST(pay_timestamp_epoc AS BIGINT) END AS pay_epoc_bigint
FROM pos_payments
