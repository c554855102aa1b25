WITH runs AS {{default_run}}
SELECT entity AS name, variety_game_score,
       titles[1] AS game_rank_1, titles[2] AS game_rank_2, titles[3] AS game_rank_3,
       titles[4] AS game_rank_4, titles[5] AS game_rank_5, titles[6] AS game_rank_6,
       titles[7] AS game_rank_7, titles[8] AS game_rank_8, titles[9] AS game_rank_9,
       titles[10] AS game_rank_10,
       variety_genre_score,
       genres[1] AS genre_rank_1, genres[2] AS genre_rank_2, genres[3] AS genre_rank_3
FROM {{run_variety}}
