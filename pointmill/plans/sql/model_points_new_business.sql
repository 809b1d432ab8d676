WITH {{this_month}},
{{rounded_points}}
SELECT polno, product, dist, spcode, entry_month, filename FROM points WHERE nb_ind = 1
