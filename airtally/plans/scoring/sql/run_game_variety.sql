-- Each entity's game variety, its band and its titles in rank order.
SELECT run, entity, list(title ORDER BY game_rank) AS titles,
       1 - sum(title_share_sq) AS variety_game_score,
       CASE WHEN round(variety_game_score, 12) <= 0.25 THEN 'One Category'
            WHEN round(variety_game_score, 12) <= 0.5 THEN 'Mostly One Category'
            WHEN round(variety_game_score, 12) <= 0.75 THEN 'Moderate Variety'
            ELSE 'Very Variety' END AS variety_cat
FROM {{run_title_shares}}
GROUP BY run, entity
