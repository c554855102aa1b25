-- All samples with the UTC day and the ten-minute slot in which they were pulled.
SELECT *,
       CAST(timezone('UTC', pulled_at) AS DATE) AS pulled_day,
       to_timestamp(floor(epoch_us(pulled_at) / 600000000) * 600) AS slot_start
FROM stream_peeks
