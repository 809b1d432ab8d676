base_sums AS (
    SELECT val_month, polno, sum(init_sa) AS base_sa
    FROM inforce WHERE kind IN ('LD', 'PD', 'SD') GROUP BY ALL
)
