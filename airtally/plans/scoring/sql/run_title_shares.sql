-- Each entity's titles by share of hours watched.
SELECT run, entity, title, sum(share) AS title_share, sum(share * share) AS title_share_sq,
       CAST(row_number() OVER (
           PARTITION BY run, entity ORDER BY round(sum(share), 12) DESC, title
       ) AS INTEGER) AS game_rank
FROM (
    SELECT *, coalesce(hours / nullif(sum(hours) OVER channel, 0), 0) AS share
    FROM {{run_game_hours}}
    WINDOW channel AS (PARTITION BY run, channel_id)
)
GROUP BY run, entity, title
