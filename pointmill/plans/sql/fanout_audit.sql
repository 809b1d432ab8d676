WITH {{this_month}},
{{rounded_points}},
policies AS (
    SELECT polno, count(*) FILTER (plan <> 'R7SD') AS component_count,
        count(*) FILTER (plan = 'R7SD') AS savings_count
    FROM inforce GROUP BY ALL
)
SELECT polno, component_count, point_count, coalesce(pair_count, 0) AS pair_count, savings_count
FROM policies
JOIN (SELECT polno, count(*) AS point_count FROM points GROUP BY ALL) USING (polno)
LEFT JOIN (SELECT polno, count(*) AS pair_count FROM pairs GROUP BY ALL) USING (polno)
WHERE point_count > component_count
