-- The channel and game pairs with enough recent samples to count.
SELECT channel_id, game_id
FROM {{recent_samples}}
WHERE channel_id IS NOT NULL AND game_id IS NOT NULL
GROUP BY channel_id, game_id
HAVING count(*) > 18
