-- Every poll whose game differs from that of the channel's previous poll with a game.
SELECT channel_id, pulled_at AS switched_at,
       lag(game_id) OVER timeline AS from_game_id, game_id AS to_game_id,
       pulled_at <= lag(pulled_at) OVER timeline + INTERVAL 30 MINUTE AS is_live
FROM {{distinct_polls}}
WHERE game_id IS NOT NULL
WINDOW timeline AS (PARTITION BY channel_id ORDER BY pulled_at)
QUALIFY from_game_id <> to_game_id
