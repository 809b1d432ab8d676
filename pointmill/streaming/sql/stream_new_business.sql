WITH {{this_month}},
windowed AS (
    SELECT entry_date - unnest(range(7))::INT AS window_start, partner, prem
    FROM inforce WHERE year(entry_date) = val_month // 100
)
SELECT window_start, partner, count(*) AS component_count, sum(prem) AS annual_prem
FROM windowed GROUP BY ALL
