states AS (
    SELECT polno, val_month, count(*) FILTER (ppstat = 'IF') AS inforce_count,
        coalesce(sum(cur_sa) FILTER (ppstat = 'IF'), 0) AS cur_sa
    FROM components GROUP BY ALL
)
