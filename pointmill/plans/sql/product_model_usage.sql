WITH {{this_month}},
{{lookups}},
model_keys AS (
    SELECT packcode, product, dist, count(*) AS lookup_rows, count(DISTINCT m) AS variants
    FROM models m GROUP BY ALL
),
used AS (
    SELECT *, (
        SELECT count(*) FROM inforce i
        WHERE i.packcode = k.packcode AND i.plan = k.product
            AND i.partner IN (SELECT partner FROM dists d WHERE d.dist = k.dist)
    ) AS component_count
    FROM model_keys k
)
SELECT *, CASE WHEN variants > 1 THEN 'conflicting' WHEN lookup_rows > 1 THEN 'repeated'
               WHEN component_count = 0 THEN 'unused' ELSE 'ok' END AS verdict
FROM used
