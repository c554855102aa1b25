SELECT channel_id, count(*) AS samples, avg(viewers) AS acv
FROM {{recent_samples}}
GROUP BY channel_id
