WITH aired AS (SELECT *, count(*) OVER (PARTITION BY game_id) AS reach FROM {{regularly_aired}})
SELECT a.game_id AS game_a, b.game_id AS game_b, count(*) AS shared_channels,
       a.reach AS channels_a, b.reach AS channels_b,
       count(*) / (a.reach + b.reach - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT channel_id) FROM aired) / (a.reach * b.reach) AS lift
FROM aired a JOIN aired b ON a.channel_id = b.channel_id AND a.game_id < b.game_id
GROUP BY a.game_id, b.game_id, a.reach, b.reach
