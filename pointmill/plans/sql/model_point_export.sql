WITH {{this_month}},
{{rounded_points}}
SELECT filename, count(*) AS point_count, count(DISTINCT polno) AS policy_count
FROM points GROUP BY ALL
