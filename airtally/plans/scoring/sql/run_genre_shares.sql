-- Each entity's genres by share of genre-mapped hours watched.
SELECT run, entity, genre, sum(share) AS genre_share, sum(share) ** 2 AS genre_share_sq,
       CAST(row_number() OVER (
           PARTITION BY run, entity ORDER BY round(sum(share), 12) DESC, genre
       ) AS INTEGER) AS genre_rank
FROM (
    SELECT *, coalesce(hours / nullif(sum(hours) OVER channel, 0), 0) AS share
    FROM {{run_game_hours}} JOIN game_genres USING (title)
    WHERE genre IS NOT NULL
    WINDOW channel AS (PARTITION BY run, channel_id)
)
GROUP BY run, entity, genre
