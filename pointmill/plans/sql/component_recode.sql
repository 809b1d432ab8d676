WITH {{this_month}},
{{lookups}}
SELECT polno, packcode, plan, dist, list_position(['M', 'F'], sex) - 1 AS sex, freq AS prem_freq,
    CASE right(plan, 2) WHEN 'LD' THEN 'Basic' WHEN 'ID' THEN 'Increase' WHEN 'TD' THEN 'Topup'
                        WHEN 'LA' THEN 'Basic-ADB' WHEN 'LT' THEN 'Basic-TPD' END AS component,
    init_whole AS init_sa, cur_whole AS cur_sa, floor(op)::DECIMAL(22, 2) AS op,
    doi8 // 10000 AS e_yr, doi8 // 100 % 100 AS e_mo, doi8 % 100 AS e_day,
    dob8 // 10000 AS b_yr, dob8 // 100 % 100 AS b_mo, dob8 % 100 AS b_day
FROM inforce LEFT JOIN dists USING (partner)
