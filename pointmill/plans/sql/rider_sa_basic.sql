WITH {{this_month}},
{{base_sums}}
SELECT polno, plan, init_whole AS init_sa,
    if(plan SIMILAR TO '(?s).*[LPS]D', init_whole, base_sa) AS sa_basic
FROM inforce LEFT JOIN base_sums USING (polno)
