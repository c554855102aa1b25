SELECT channel_id, count(*) / 6 AS airtime, avg(viewers) AS acv,
       count(*) FILTER (title IN (SELECT title FROM title_lists WHERE list_name = 'shooter'))
           / count(*) AS pct_shooter_airtime,
       count(*) FILTER (title IN (SELECT title FROM title_lists WHERE list_name = 'nongaming'))
           / count(*) AS pct_nongaming_airtime,
       count(*) > 180 AS over_30_hours
FROM stream_peeks LEFT JOIN games USING (game_id)
WHERE channel_id IS NOT NULL
GROUP BY channel_id
