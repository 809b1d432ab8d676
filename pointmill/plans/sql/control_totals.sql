WITH {{this_month}},
disposed AS (
    SELECT *, CASE
        WHEN ppstat IS DISTINCT FROM 'IF' THEN 'not_in_force'
        WHEN plan IS NULL THEN 'no_plan'
        WHEN plan <> 'R7SD' THEN 'valued'
        WHEN polno IN (SELECT polno FROM inforce WHERE plan = 'R7PD') THEN 'savings_merged'
        ELSE 'savings_dropped' END AS disposition
    FROM components
)
SELECT disposition, count(*) AS row_count, count(DISTINCT polno) AS policy_count,
    sum(init_sa) AS init_sa, sum(cur_sa) AS cur_sa, sum(ure_tt_uv) AS ure_tt_uv
FROM disposed GROUP BY ALL
