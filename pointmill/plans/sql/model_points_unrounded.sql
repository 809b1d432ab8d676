WITH {{this_month}},
basis AS (SELECT false AS rounding),
{{points}}
SELECT * EXCLUDE (val_month) FROM points
