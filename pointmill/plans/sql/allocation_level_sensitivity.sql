WITH {{this_month}},
{{lookups}},
allocated AS (
    SELECT alloc_level::INT AS alloc_level, polno, prem,
        if(prem < alloc_level AND filename IS DISTINCT FROM 'U_SULT', 0.95, 0.97) AS share
    FROM generate_series(100000, 1000000, 100000) levels(alloc_level) LEFT JOIN modelled ON true
)
SELECT alloc_level, count(polno) FILTER (share = 0.95) AS rows_at_95,
    count(polno) FILTER (share = 0.97) AS rows_at_97, sum(prem * share) AS allocated_prem
FROM allocated GROUP BY ALL
