WITH {{this_month}}
SELECT plan, if(born_early, 'born_before_1940', 'half_year_birthday') AS cause,
    age_corrected - age AS age_change, count(*) AS component_count,
    count(DISTINCT polno) AS policy_count, sum(cur_sa) AS cur_sa
FROM inforce WHERE age_corrected <> age GROUP BY ALL
