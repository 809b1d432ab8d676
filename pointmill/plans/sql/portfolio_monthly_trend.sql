WITH {{all_months}},
premiums AS (
    SELECT 'unit_linked' AS portfolio, val_month, prem FROM inforce
    UNION ALL
    SELECT 'mortgage', val_month, annual_prem FROM mortgage_points
)
SELECT portfolio, val_month, count(*) AS row_count,
    count(*) FILTER (prem <= 0) AS non_positive_count, count(*) - count(prem) AS null_count,
    sum(prem) AS annual_prem,
    sum(prem) - lag(sum(prem)) OVER (PARTITION BY portfolio ORDER BY val_month) AS prem_change
FROM premiums GROUP BY portfolio, val_month
