WITH {{this_month}}
SELECT plan, sex, freq AS prem_freq, doi8 // 10000 AS entry_year,
    (floor(age / 5) * 5)::INT AS age_band, count(*) AS init_pols_if,
    sum(prem) AS annual_prem, sum(cur_sa) AS cur_sa, sum(ure_tt_uv) AS ure_tt_uv
FROM inforce GROUP BY ALL
