SELECT channel_id, timezone('UTC', CAST(pulled_day - days_in AS TIMESTAMP)) AS period_start,
       count(*) AS samples, avg(viewers) AS acv, max(viewers) AS peak_viewers
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_in FROM {{dated_samples}})
WHERE channel_id IS NOT NULL AND pulled_at IS NOT NULL
GROUP BY channel_id, period_start
