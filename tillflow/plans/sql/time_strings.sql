-- Record time as local ISO text at +02:00 and as epoch-millisecond text.
WITH b AS (
  SELECT invoice_number, record_ts, CAST(floor(epoch_us(record_ts) / 1000) AS BIGINT) AS ms FROM pos_baskets
)
SELECT invoice_number, record_ts,
       strftime(make_timestamp((ms + 7200000) * 1000), '%Y-%m-%dT%H:%M:%S.%g') || '+02:00' AS local_text,
       CAST(ms AS VARCHAR) AS epoch_text
FROM b
