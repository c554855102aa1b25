WITH RECURSIVE aired_games AS (SELECT DISTINCT game_id FROM {{regularly_aired}}),
weights AS (
    SELECT unnest([game_a, game_b]) AS game_id, unnest([game_b, game_a]) AS voter, shared_channels
    FROM {{game_pair_affinity}}
),
labels(game_id, genre, round_no) USING KEY (game_id) AS (
    SELECT game_id, min(genre), 0
    FROM aired_games JOIN games USING (game_id) JOIN game_genres USING (title)
    WHERE genre IS NOT NULL
    GROUP BY game_id
    UNION ALL
    SELECT game_id, first(genre ORDER BY weight DESC, genre), max(latest) + 1
    FROM (
        SELECT w.game_id, l.genre, sum(shared_channels) AS weight, max(l.round_no) AS latest
        FROM weights w JOIN recurring.labels l ON l.game_id = w.voter
        WHERE w.game_id NOT IN (SELECT game_id FROM recurring.labels)
        GROUP BY w.game_id, l.genre
    )
    GROUP BY game_id
)
SELECT game_id, genre, round_no FROM aired_games LEFT JOIN labels USING (game_id)
