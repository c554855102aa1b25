SELECT channel_id, name, language AS lang, game_id, title, acv, airtime,
       airtime * acv AS hours_watched,
       EXISTS (FROM title_lists l WHERE l.title = g.title AND list_name = 'shooter') AS is_shooter,
       EXISTS (FROM title_lists l WHERE l.title = g.title AND list_name = 'nongaming')
           AS is_nongaming
FROM (
    SELECT channel_id, game_id, avg(viewers) AS acv, count(*) / 6 AS airtime
    FROM {{recent_samples}}
    GROUP BY channel_id, game_id
)
LEFT JOIN channels USING (channel_id)
LEFT JOIN games g USING (game_id)
