WITH {{this_month}},
to_merge AS (SELECT *, true AS rounding FROM inforce),
{{merged}}
SELECT polno, plan AS product,
    annual_prem_b, annual_prem_b_a, annual_prem_b_c,
    annual_prem_xh, annual_prem_xh_a, annual_prem_xh_c,
    annual_prem_xo, annual_prem_xo_a, annual_prem_xo_c,
    annual_prem, annual_prem_a, annual_prem_c,
    sum_assured, sum_assured_a, sum_assured_c,
    val_units, val_units_a, val_units_c,
    init_sa, init_sa_a, init_sa_c,
    no_unit
FROM merged
