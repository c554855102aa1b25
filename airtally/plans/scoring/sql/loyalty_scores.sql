WITH runs AS {{default_run}}
SELECT entity AS name, loyalty_category, final_loyalty_score FROM {{run_loyalty}}
