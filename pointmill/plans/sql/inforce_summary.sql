WITH {{this_month}},
{{lookups}}
SELECT if(grouping(spcode) = 1, 'total', if(grouping(filename) = 1, 'channel', 'model')) AS grain,
    spcode, filename, count(*) AS component_count, count(DISTINCT polno) AS policy_count,
    sum(prem) AS annual_prem, sum(cur_sa) AS cur_sa
FROM routed GROUP BY ROLLUP (spcode, filename)
