WITH runs AS {{default_run}}
SELECT name, title, channel_id, viewers, game_id
FROM {{run_fenced_samples}}
WHERE viewers BETWEEN lower_bound AND upper_bound
