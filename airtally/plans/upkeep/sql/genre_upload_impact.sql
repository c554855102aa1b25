WITH merged AS MATERIALIZED (SELECT title, genre FROM {{genre_lookup_merge}}),
today AS MATERIALIZED {{variety_scores}},
proposed AS (WITH game_genres AS (FROM merged) FROM {{variety_scores}})
SELECT name, today.genre_rank_1 AS old_genre, proposed.genre_rank_1 AS new_genre,
       today.variety_genre_score AS old_concentration,
       proposed.variety_genre_score AS new_concentration
FROM today FULL JOIN proposed USING (name)
WHERE old_genre IS DISTINCT FROM new_genre
