SELECT from_game_id, to_game_id, count(*) AS transitions,
       count(*) FILTER (is_live) AS live_transitions, count(DISTINCT channel_id) AS channel_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_game_id) AS probability
FROM {{game_switches}}
GROUP BY from_game_id, to_game_id
