WITH {{this_month}},
bases AS (FROM components WHERE kind IN ('LD', 'PD', 'SD')),
unbased AS (
    SELECT polno, count(*) AS component_count, sum(cur_sa) AS cur_sa
    FROM inforce ANTI JOIN (FROM bases WHERE ppstat = 'IF') USING (polno) GROUP BY ALL
)
SELECT *, if(polno IN (SELECT polno FROM bases), 'base_not_in_force', 'base_absent') AS cause
FROM unbased
