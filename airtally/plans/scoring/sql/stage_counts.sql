WITH fetched AS {{sliced_sample_extract}}, titles AS {{title_audience}}
SELECT 'activity' AS stage, count(*) AS row_count FROM {{channel_game_activity}}
UNION ALL SELECT 'fetched', count(*) FROM fetched
UNION ALL SELECT 'eligible_samples', count(*) FROM fetched SEMI JOIN {{content_mix}} USING (name)
UNION ALL SELECT 'clean_samples', count(*) FROM {{clean_samples}}
UNION ALL SELECT 'title_pairs', count(*) FROM titles
UNION ALL SELECT 'supported_pairs', count(*) FROM titles WHERE supported
UNION ALL SELECT 'supported_names', count(DISTINCT name) FROM titles WHERE supported
UNION ALL SELECT 'scored_names', count(*) FROM {{loyalty_scores}}
UNION ALL SELECT 'game_shares', count(*) FROM {{game_shares}}
UNION ALL SELECT 'scorecard', count(*) FROM {{scorecard}}
