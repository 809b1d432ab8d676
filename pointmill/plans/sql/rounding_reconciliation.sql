WITH {{this_month}}
SELECT plan, count(*) AS component_count,
    count(*) FILTER (prem <> prem_unrounded OR init_whole <> init_sa OR cur_whole <> cur_sa)
        AS changed_count,
    sum(prem) AS annual_prem_on, sum(prem_unrounded) AS annual_prem_off,
    sum(init_whole) AS init_sa_on, sum(init_sa) AS init_sa_off,
    sum(cur_whole) AS cur_sa_on, sum(cur_sa) AS cur_sa_off
FROM inforce GROUP BY ALL
