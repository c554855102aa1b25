SELECT language AS lang, CAST(isodow(local_time) AS INTEGER) AS weekday_no,
       CAST(hour(local_time) AS INTEGER) AS hour_no, count(DISTINCT channel_id) AS channel_count,
       count(*) / 6 AS airtime, avg(viewers) AS acv, quantile_cont(viewers, 0.5) AS median_viewers
FROM {{local_samples}} JOIN channels USING (channel_id)
WHERE language IS NOT NULL
GROUP BY lang, weekday_no, hour_no
