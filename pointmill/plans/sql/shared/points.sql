-- The model points of each `val_month` in `inforce`, with the switch in `basis`.
{{lookups}},
{{pairs}},
{{base_sums}},
to_merge AS (
    SELECT *, (FROM basis) AS rounding
    FROM routed
    LEFT JOIN pairs USING (val_month, polno)
    LEFT JOIN base_sums USING (val_month, polno)
),
{{merged}},
to_reinsure AS (FROM merged),
{{reinsured}},
points AS (
    SELECT val_month, spcode, age AS age_at_entry, annual_prem_b, annual_prem_xh, annual_prem_xo,
        sub_risk AS annual_prem_xh_pc, 0 AS annual_prem_xo_pc, annual_prem,
        doi8 % 100 AS entry_day, doi8 // 100 % 100 AS entry_month, doi8 // 10000 AS entry_year,
        1 AS init_pols_if, pol_term_y, prem_paybl_y, freq AS prem_freq,
        list_position(['M', 'F'], sex) - 1 AS sex, sum_assured, dist, plan AS product,
        coalesce(rpul_packcode, packcode) AS package_code, re_ind, rpr_reass_pc, filename, polno,
        0 AS loan_int_pc, 0 AS add_term_m, 0 AS gtd_min_db, 0 AS rpr_ridc, 'N/A' AS res_code,
        if(annual_prem_a < 500000 AND filename IS DISTINCT FROM 'U_SULT', 95, 97) AS alloc_pc,
        val_units, 'N/A' AS csv_code, init_sa, no_unit, 0 AS policy_status, 0 AS acc_clm,
        if(plan SIMILAR TO '(?s).*[LPS]D', init_sa, base_sa) AS sa_basic, spcode AS channel_code,
        annual_prem_b_a, annual_prem_b_c, annual_prem_xh_a, annual_prem_xh_c,
        annual_prem_xo_a, annual_prem_xo_c, annual_prem_a, annual_prem_c,
        sum_assured_a, sum_assured_c, val_units_a, val_units_c, init_sa_a, init_sa_c,
        if(doi8 // 10000 = val_month // 100, 1, 0) AS nb_ind
    FROM reinsured
)
