WITH polls AS (
    FROM {{recent_samples}}
    WHERE channel_id IS NOT NULL AND game_id IS NOT NULL AND viewers IS NOT NULL
),
by_channel AS (
    SELECT game_id, channel_id, sum(viewers) AS audience,
           sum(viewers) / nullif(sum(sum(viewers)) OVER (PARTITION BY game_id), 0) AS share
    FROM polls
    GROUP BY game_id, channel_id
),
medians AS (SELECT game_id, quantile_cont(viewers, 0.5) AS median_viewers FROM polls GROUP BY 1)
SELECT game_id, title, count(*) AS channel_count, sum(audience) / 6 AS hours_watched,
       sum(audience) / nullif(sum(sum(audience)) OVER (), 0) AS market_share, median_viewers,
       sum(share * share) AS channel_concentration,
       first(channel_id ORDER BY audience DESC, channel_id) AS top_channel_id
FROM by_channel JOIN medians USING (game_id) LEFT JOIN games USING (game_id)
GROUP BY game_id, title, median_viewers
