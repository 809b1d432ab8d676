WITH book AS (FROM prior_components),
{{components}},
{{rounded_points}}
SELECT val_month, count(*) AS point_count, count(DISTINCT polno) AS policy_count,
    count(*) FILTER (nb_ind = 1) AS new_business_count
FROM points GROUP BY ALL
