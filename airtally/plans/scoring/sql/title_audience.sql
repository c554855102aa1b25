WITH runs AS {{default_run}}
SELECT entity AS name, title, samples, mean_viewers, supported FROM {{run_title_audience}}
