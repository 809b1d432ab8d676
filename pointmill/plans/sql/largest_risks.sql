WITH {{this_month}},
policies AS (
    SELECT partner, polno, sum(cur_whole) AS gross_sa,
        sum(CASE WHEN plan LIKE 'CM%' THEN least(cur_whole * 0.5, 1000000)
                 WHEN plan = 'R1LD' THEN least(cur_whole, 2500000)
                 ELSE cur_whole END::DECIMAL(22, 2)) AS retained_sa
    FROM inforce WHERE cur_whole > 0 GROUP BY ALL
)
SELECT partner,
    (row_number() OVER (PARTITION BY partner ORDER BY retained_sa DESC, polno))::INT AS risk_rank,
    polno, gross_sa, retained_sa
FROM policies QUALIFY risk_rank <= 20
