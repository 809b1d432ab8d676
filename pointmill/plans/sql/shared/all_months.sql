{{run}},
book AS (
    SELECT *, (FROM run) AS val_month FROM policy_components
    UNION ALL BY NAME
    FROM prior_components WHERE val_month < (FROM run)
),
months AS (
    SELECT val_month,
        lag(val_month) OVER (ORDER BY val_month) AS month_before,
        lead(val_month) OVER (ORDER BY val_month) AS month_after
    FROM (SELECT val_month FROM book UNION FROM run)
),
{{components}}
