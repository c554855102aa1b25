SELECT pulled_day, count(*) AS samples,
       count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
       quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.99) AS p99_delay,
       max(delay) AS max_delay
FROM (
    SELECT pulled_day, (epoch_us(loaded_at) - epoch_us(pulled_at)) / 1e6 AS delay
    FROM {{dated_samples}}
    WHERE pulled_at IS NOT NULL
)
GROUP BY pulled_day
