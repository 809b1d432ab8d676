WITH {{this_month}},
{{lookups}},
planned AS (SELECT *, true AS is_component FROM inforce WHERE plan IS NOT NULL),
placed AS (FROM planned JOIN (SELECT DISTINCT * FROM dists) USING (partner)),
matches AS (
    SELECT 'distributors' AS lookup_name, partner, lookup_rows, polno, is_component
    FROM (SELECT partner, count(*) AS lookup_rows FROM dists GROUP BY ALL)
    LEFT JOIN planned USING (partner) WHERE partner IS NOT NULL
    UNION ALL BY NAME
    SELECT 'channels' AS lookup_name, dist, lookup_rows, polno, is_component
    FROM (SELECT dist, count(*) AS lookup_rows FROM channels GROUP BY ALL)
    LEFT JOIN placed USING (dist) WHERE dist IS NOT NULL
    UNION ALL BY NAME
    SELECT 'product_models' AS lookup_name, packcode, plan, dist, lookup_rows, polno, is_component
    FROM (SELECT packcode, product AS plan, dist, count(*) AS lookup_rows FROM models GROUP BY ALL)
    LEFT JOIN placed USING (packcode, plan, dist)
    WHERE packcode IS NOT NULL AND plan IS NOT NULL AND dist IS NOT NULL
)
SELECT lookup_name, partner, packcode, plan, dist, lookup_rows,
    count(is_component) AS component_count, count(DISTINCT polno) AS policy_count
FROM matches WHERE lookup_rows > 1 GROUP BY ALL
