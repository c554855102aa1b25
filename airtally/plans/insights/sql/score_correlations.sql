WITH complete AS (
    SELECT channel_id, acv, final_loyalty_score, pct_shooter_airtime, variety_game_score
    FROM {{scorecard}}
    WHERE acv IS NOT NULL AND variety_game_score IS NOT NULL
),
positions AS (
    SELECT channel_id, measure, round(amount, 9) AS rounded,
           row_number() OVER (PARTITION BY measure ORDER BY rounded) AS place
    FROM (UNPIVOT complete ON COLUMNS(* EXCLUDE (channel_id)) INTO NAME measure VALUE amount)
),
ranks AS (SELECT *, avg(place) OVER (PARTITION BY measure, rounded) AS mean_place FROM positions),
measures(measure) AS (
    VALUES ('acv'), ('final_loyalty_score'), ('pct_shooter_airtime'), ('variety_game_score')
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(x.channel_id) AS channel_count,
       nullif(corr(x.mean_place, y.mean_place), 'NaN'::DOUBLE) AS rank_correlation
FROM measures a
JOIN measures b ON a.measure < b.measure
LEFT JOIN ranks x ON x.measure = a.measure
LEFT JOIN ranks y ON y.measure = b.measure AND y.channel_id = x.channel_id
GROUP BY measure_a, measure_b
