WITH {{all_months}},
treaty AS (
    SELECT *, CASE WHEN plan = 'R1LD' THEN greatest(cur_whole - 2500000, 0)
                   WHEN cur_whole <= 2000000 THEN cur_whole * 0.5
                   ELSE cur_whole - 1000000 END::DECIMAL(22, 2) AS ceded
    FROM inforce WHERE cur_whole > 0 AND (plan = 'R1LD' OR plan LIKE 'CM%')
)
SELECT val_month, plan, doi8 // 10000 AS entry_year, count(*) AS component_count,
    count(*) FILTER (ceded > 0) AS reinsured_count, sum(cur_whole) AS gross_sa,
    sum(ceded) AS ceded_sa, sum(cur_whole - ceded) AS retained_sa
FROM treaty GROUP BY ALL
