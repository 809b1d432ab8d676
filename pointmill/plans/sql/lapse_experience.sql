WITH {{all_months}},
exposure AS (
    SELECT polno, month_after, min(mode) AS mode,
        val_month // 100 - min(doi8) // 10000 AS policy_years
    FROM inforce JOIN months USING (val_month)
    WHERE kind IN ('LD', 'PD') AND month_after IS NOT NULL GROUP BY polno, val_month, month_after
),
lapses AS (
    SELECT polno, val_month AS month_after, 1 AS lapse FROM components WHERE ppstat IN ('LA', 'SU')
    EXCEPT
    SELECT polno, val_month, 1 FROM inforce
)
SELECT mode, policy_years, count(*) AS exposed, count(lapse) AS lapsed,
    lapsed / exposed AS lapse_rate
FROM exposure LEFT JOIN lapses USING (polno, month_after) GROUP BY mode, policy_years
