{{run}},
book AS (SELECT *, (FROM run) AS val_month FROM policy_components),
{{components}}
