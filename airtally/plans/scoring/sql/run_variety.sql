-- Game and genre variety of the entities that aired a mapped title.
SELECT *
FROM {{run_game_variety}}
JOIN (
    SELECT run, entity, list(genre ORDER BY genre_rank) AS genres,
           sum(genre_share_sq) AS variety_genre_score
    FROM {{run_genre_shares}}
    GROUP BY run, entity
) USING (run, entity)
