WITH {{this_month}},
classed AS (
    SELECT *, if(kind IN ('LD', 'PD', 'SD'), 'base', if(plan LIKE '%TD', 'topup', 'other')) AS role
    FROM inforce
)
SELECT polno, count(*) AS component_count,
    coalesce(string_agg(DISTINCT plan, ',' ORDER BY plan), '') AS plan_list,
    coalesce(sum(prem) FILTER (role = 'base'), 0) AS base_prem,
    coalesce(sum(prem) FILTER (role = 'topup'), 0) AS topup_prem,
    coalesce(sum(prem) FILTER (role = 'other'), 0) AS other_prem,
    coalesce(sum(ure_tt_uv), 0) AS fund_value
FROM classed GROUP BY ALL
