WITH runs AS {{default_run}}
SELECT entity AS name, genre, genre_share, genre_share_sq, genre_rank FROM {{run_genre_shares}}
