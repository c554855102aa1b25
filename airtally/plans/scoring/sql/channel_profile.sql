WITH mix AS (
    SELECT *, round(shooter_airtime * 6) AS shooter_rows, round(total_airtime * 6) AS all_rows
    FROM {{content_mix}}
)
SELECT channel_id, name, acv, lang,
       CASE WHEN shooter_rows = 0 THEN 'never_played_shooter'
            WHEN shooter_rows * 10000 < all_rows THEN NULL
            WHEN shooter_rows * 5 < all_rows THEN 'nonshooter1to20'
            WHEN shooter_rows * 2 <= all_rows THEN 'enthusiast_2050'
            ELSE 'shooter50plus' END AS shooter_group,
       pct_shooter_airtime, pct_nonshooter_airtime, pct_non_gaming, total_airtime,
       variety_game_score, COLUMNS('genre_rank_.*'), COLUMNS('game_rank_.*')
FROM mix
JOIN {{channel_acv}} USING (channel_id)
LEFT JOIN {{variety_scores}} USING (name)
