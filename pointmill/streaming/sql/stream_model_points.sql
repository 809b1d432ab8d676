WITH {{run}},
{{latest}},
book AS (SELECT *, (FROM run) AS val_month FROM amended),
{{components}},
{{rounded_points}}
SELECT * EXCLUDE (val_month) FROM points
