WITH {{this_month}},
{{lookups}},
monthly AS (
    SELECT spcode, doi8 // 100 % 100 AS entry_month,
        count(*) AS component_count, count(DISTINCT polno) AS policy_count,
        coalesce(sum(if(mode = 'S' OR plan LIKE '%TD', prem, 0)), 0) AS single_prem,
        coalesce(sum(if(mode = 'S' OR plan LIKE '%TD', 0, prem)), 0) AS regular_prem
    FROM inforce LEFT JOIN dists USING (partner) LEFT JOIN channels USING (dist)
    WHERE doi8 // 10000 = val_month // 100 GROUP BY ALL
)
SELECT *,
    sum(single_prem + regular_prem) OVER (PARTITION BY spcode ORDER BY entry_month) AS ytd_prem
FROM monthly
