SELECT period_no AS slice_no,
       DATE '2024-04-01' - (18 * period_no + 17) AS first_day,
       DATE '2024-04-01' - 18 * period_no AS last_day,
       name, title, channel_id, viewers, game_id
FROM {{local_samples}} JOIN channels USING (channel_id) JOIN games USING (game_id)
