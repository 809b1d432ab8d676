WITH {{latest}},
-- Two months stand for the book before and after amending.
book AS (
    SELECT *, 1 AS val_month FROM policy_components
    UNION ALL BY NAME
    SELECT *, 2 AS val_month FROM amended
),
{{components}},
{{rounded_points}}
SELECT polno,
    count(*) FILTER (val_month = 1) AS points_before,
    count(*) FILTER (val_month = 2) AS points_after
FROM (SELECT DISTINCT polno FROM policy_amendments) LEFT JOIN points USING (polno)
GROUP BY ALL
