WITH book AS (
    SELECT *, true AS is_current FROM policy_components
    UNION ALL BY NAME
    SELECT *, false AS is_current FROM prior_components
    WHERE val_month = (SELECT max(val_month) FROM prior_components)
),
{{components}},
totals AS (
    SELECT is_current, polno, plan, count(*) AS n,
        sum(coalesce(op, 0)) AS op, sum(coalesce(cur_sa, 0)) AS cur_sa
    FROM inforce GROUP BY ALL
)
SELECT coalesce(p.polno, c.polno) AS polno, coalesce(p.plan, c.plan) AS plan,
    if(c.n IS NULL, 'only_prior', if(p.n IS NULL, 'only_current', 'changed')) AS verdict,
    p.n AS prior_rows, c.n AS current_rows, p.op AS prior_op, c.op AS current_op,
    p.cur_sa AS prior_cur_sa, c.cur_sa AS current_cur_sa
FROM (FROM totals WHERE NOT is_current) p
FULL JOIN (FROM totals WHERE is_current) c
    ON p.polno = c.polno AND p.plan IS NOT DISTINCT FROM c.plan
WHERE p.n IS DISTINCT FROM c.n OR abs(p.op - c.op) > 1 OR abs(p.cur_sa - c.cur_sa) > 1
