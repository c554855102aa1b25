SELECT lang, genre_rank_1,
       CAST(row_number() OVER (
           PARTITION BY lang, genre_rank_1 ORDER BY acv DESC, channel_id
       ) AS INTEGER) AS place,
       channel_id, name, acv, game_rank_1, variety_cat, final_loyalty_score
FROM {{scorecard}}
WHERE loyalty_category = 'High' AND genre_rank_1 IS NOT NULL AND acv IS NOT NULL
QUALIFY place <= 10
