WITH runs AS {{default_run}}
SELECT entity AS name, variety_game_score, variety_cat FROM {{run_game_variety}}
