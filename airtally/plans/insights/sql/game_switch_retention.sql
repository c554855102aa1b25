SELECT s.channel_id, switched_at, from_game_id, to_game_id,
       avg(viewers) FILTER (pulled_at < switched_at AND game_id = from_game_id) AS viewers_before,
       avg(viewers) FILTER (pulled_at >= switched_at AND game_id = to_game_id) AS viewers_after,
       if(viewers_before > 0, viewers_after / viewers_before, NULL) AS retention
FROM {{game_switches}} s
JOIN {{distinct_polls}} p
  ON p.channel_id = s.channel_id
 AND epoch_us(pulled_at) >= epoch_us(switched_at) - 1800000000
 AND epoch_us(pulled_at) < epoch_us(switched_at) + 1800000000
WHERE is_live
GROUP BY s.channel_id, switched_at, from_game_id, to_game_id
