WITH RECURSIVE links AS (
    SELECT unnest([game_a, game_b]) AS game_id, unnest([game_b, game_a]) AS relative
    FROM {{game_pair_affinity}}
    WHERE shared_channels >= 2
      AND 20 * shared_channels >= channels_a + channels_b - shared_channels
),
reached(origin, game_id) AS (
    SELECT game_id, game_id FROM {{regularly_aired}}
    UNION
    SELECT origin, relative FROM reached JOIN links USING (game_id)
)
SELECT origin AS game_id, min(game_id) AS family_id, count(*) AS family_size
FROM reached
GROUP BY origin
