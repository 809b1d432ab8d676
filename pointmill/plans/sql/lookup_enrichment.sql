WITH {{this_month}},
{{lookups}}
SELECT polno, plan, doi, dist, spcode, spcode AS channel_code, filename,
    if(doi8 // 10000 = val_month // 100, 1, 0) AS nb_ind
FROM routed
