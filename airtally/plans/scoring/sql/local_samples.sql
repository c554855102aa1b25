-- The samples in the 90 Los Angeles days ending with the default run date.
SELECT *, CAST((DATE '2024-04-01' - CAST(local_time AS DATE)) // 18 AS INTEGER) AS period_no
FROM (SELECT *, timezone('America/Los_Angeles', pulled_at) AS local_time FROM stream_peeks)
WHERE CAST(local_time AS DATE) BETWEEN DATE '2024-01-03' AND DATE '2024-04-01'
