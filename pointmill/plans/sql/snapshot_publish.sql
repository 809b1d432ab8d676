WITH {{run}},
archive AS (
    SELECT *, (FROM run) AS val_month FROM policy_components
    UNION ALL BY NAME
    FROM prior_components WHERE val_month <> (FROM run)
)
SELECT val_month, count(*) AS row_count, count(DISTINCT polno) AS policy_count,
    sum(cur_sa) AS cur_sa, sum(ure_tt_uv) AS ure_tt_uv
FROM archive GROUP BY ALL
