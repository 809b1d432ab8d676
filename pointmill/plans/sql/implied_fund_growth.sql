WITH RECURSIVE {{this_month}},
aged AS (
    SELECT *, (val_month // 100 - year(entry_date)) * 12 + val_month % 100 - month(entry_date) AS n
    FROM inforce WHERE op > 0 AND ure_tt_uv > 0 AND freq IS NOT NULL
),
scheduled AS (
    SELECT polno, plan, doi, op, ure_tt_uv, n,
        if(plan LIKE '%TD' OR mode = 'S', [0], generate_series(0, n, 12 // freq)) AS paid_at
    FROM aged WHERE n BETWEEN 12 AND 1200
),
-- Bisection, summing every payment on its own.
search AS (
    SELECT *, 1.55::DOUBLE AS g, 0.725::DOUBLE AS step FROM scheduled
    UNION ALL
    SELECT * REPLACE (
        g + if(op * list_sum([g ** ((n - t) / 12) FOR t IN paid_at]) < ure_tt_uv, step, -step) AS g,
        step / 2 AS step)
    FROM search WHERE step > 1e-13
)
SELECT polno, plan, doi, op, ure_tt_uv, len(paid_at)::INT AS payment_count,
    if(ure_tt_uv / op BETWEEN list_sum([0.1 ** ((n - t) / 12) FOR t IN paid_at]) * (1 - 1e-13)
                          AND list_sum([3 ** ((n - t) / 12) FOR t IN paid_at]) * (1 + 1e-13),
       g, NULL) AS growth_factor
FROM search WHERE step <= 1e-13
