WITH weeks AS (
    SELECT CAST(date_trunc('week', pulled_day) AS DATE) AS week_start, genre,
           sum(viewers) AS audience
    FROM {{dated_samples}}
    JOIN games USING (game_id)
    JOIN (SELECT DISTINCT * FROM game_genres WHERE genre IS NOT NULL) USING (title)
    WHERE pulled_at IS NOT NULL AND viewers IS NOT NULL
    GROUP BY week_start, genre
)
SELECT this.week_start, this.genre, this.audience / 6 AS hours_watched,
       this.audience / nullif(sum(this.audience) OVER (PARTITION BY this.week_start), 0)
           AS week_share,
       this.audience / nullif(earlier.audience, 0) AS week_ratio
FROM weeks this
LEFT JOIN weeks earlier ON earlier.genre = this.genre AND earlier.week_start = this.week_start - 7
