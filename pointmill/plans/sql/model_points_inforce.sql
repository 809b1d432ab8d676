WITH {{this_month}},
{{rounded_points}}
SELECT * EXCLUDE (val_month) FROM points
