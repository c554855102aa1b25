-- The samples in the trailing window of the default run date.
SELECT * FROM stream_peeks
WHERE pulled_at >= TIMESTAMPTZ '2024-01-02 00:00:00+00'
  AND pulled_at < TIMESTAMPTZ '2024-04-02 00:00:00+00'
