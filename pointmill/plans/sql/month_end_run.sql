WITH {{this_month}},
{{rounded_points}}
SELECT 'inforce' AS output_table, count(*) AS row_count, count(DISTINCT polno) AS policy_count
FROM points
UNION ALL
SELECT 'new_business', count(*), count(DISTINCT polno) FROM points WHERE nb_ind = 1
UNION ALL
SELECT 'exceptions', count(*), count(DISTINCT polno)
FROM (
    FROM inforce
    WINDOW policy AS (PARTITION BY polno)
    QUALIFY bool_or(plan = 'R7SD') OVER policy AND NOT bool_or(plan = 'R7PD') OVER policy
)
