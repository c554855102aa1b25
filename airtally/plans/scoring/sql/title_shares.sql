WITH runs AS {{default_run}}
SELECT entity AS name, title, title_share, title_share_sq, game_rank FROM {{run_title_shares}}
