WITH {{all_months}},
{{states}},
opening AS (
    SELECT polno, month_after AS val_month, inforce_count AS count_before, cur_sa AS sa_before
    FROM states JOIN months USING (val_month) WHERE month_after IS NOT NULL
),
closing AS (FROM states JOIN months USING (val_month) WHERE month_before IS NOT NULL)
SELECT val_month,
    CASE WHEN count_before IS NULL THEN 'new' WHEN count_before = 0 THEN 'reinstated'
         WHEN inforce_count IS NULL THEN 'vanished' WHEN inforce_count = 0 THEN 'terminated'
         ELSE 'continuing' END AS movement,
    count(*) AS policy_count,
    coalesce(sum(sa_before), 0) AS opening_sa, coalesce(sum(cur_sa), 0) AS closing_sa
FROM opening FULL JOIN closing USING (polno, val_month)
WHERE count_before > 0 OR inforce_count > 0 GROUP BY ALL
