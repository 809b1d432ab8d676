WITH {{this_month}},
{{lookups}},
valued AS (FROM inforce WHERE plan <> 'R7SD'),
placed AS (FROM valued JOIN (SELECT DISTINCT * FROM dists) USING (partner)),
misses AS (
    SELECT 'distributors' AS lookup_name, partner, polno FROM valued ANTI JOIN dists USING (partner)
    UNION ALL BY NAME
    SELECT 'channels' AS lookup_name, dist, polno FROM placed ANTI JOIN channels USING (dist)
    UNION ALL BY NAME
    SELECT 'product_models' AS lookup_name, packcode, plan, dist, polno
    FROM placed ANTI JOIN (SELECT *, product AS plan FROM models) USING (packcode, plan, dist)
)
SELECT lookup_name, partner, packcode, plan, dist,
    count(*) AS component_count, count(DISTINCT polno) AS policy_count
FROM misses GROUP BY ALL
