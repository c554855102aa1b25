-- The scorecard of each run.
SELECT run_date, channel_id, name, lang, acv, pct_shooter_airtime,
       genres[1] AS genre_rank_1, titles[1] AS game_rank_1, variety_game_score,
       final_loyalty_score, coalesce(variety_cat, 'Unknown') AS variety_cat, loyalty_category
FROM {{run_eligible_channels}}
JOIN {{run_loyalty}} USING (run, entity)
LEFT JOIN {{run_variety}} USING (run, entity)
