WITH {{this_month}}
SELECT partner, mode, count(*) AS component_count, count(DISTINCT polno) AS policy_count,
    sum(prem) AS annual_prem, sum(prem * (mode_freq - 1)) AS overstated_prem
FROM inforce WHERE plan LIKE '%TD' AND mode IN ('H', 'Q', 'M') GROUP BY ALL
