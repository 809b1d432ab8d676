-- The rows of `to_merge`, which says per row whether `rounding` is on, with savings folded in.
measured AS (
    SELECT * EXCLUDE (init_sa),
        (if(rounding, floor(op), op::DECIMAL(22, 2)) * freq)::DECIMAL(22, 2) AS annual_prem_b_a,
        (ehp::DECIMAL(22, 2) * freq)::DECIMAL(22, 2) AS annual_prem_xh_a,
        (eop::DECIMAL(22, 2) * freq)::DECIMAL(22, 2) AS annual_prem_xo_a,
        if(rounding, prem, prem_unrounded) AS annual_prem_a,
        if(rounding, cur_whole, cur_sa) AS sum_assured_a,
        round(ure_tt_uv::DECIMAL(22, 5) - 0.00499, 2)::DECIMAL(22, 2) AS val_units_a,
        if(rounding, init_whole, init_sa) AS init_sa_a
    FROM to_merge
),
parts AS (
    SELECT own.*,
        coalesce(saved.annual_prem_b_a, 0) AS annual_prem_b_c,
        coalesce(saved.annual_prem_xh_a, 0) AS annual_prem_xh_c,
        coalesce(saved.annual_prem_xo_a, 0) AS annual_prem_xo_c,
        coalesce(saved.annual_prem_a, 0) AS annual_prem_c,
        coalesce(saved.sum_assured_a, 0) AS sum_assured_c,
        coalesce(saved.val_units_a, 0) AS val_units_c,
        coalesce(saved.init_sa_a, 0) AS init_sa_c,
        coalesce(saved.ure_tt_unt, 0) AS no_unit_c
    FROM measured own
    LEFT JOIN (FROM measured WHERE plan = 'R7SD') saved
        ON saved.polno = if(own.plan = 'R7PD', own.polno, NULL) AND saved.val_month = own.val_month
    WHERE own.plan <> 'R7SD'
),
merged AS (
    SELECT *,
        (annual_prem_b_a + annual_prem_b_c)::DECIMAL(22, 2) AS annual_prem_b,
        (annual_prem_xh_a + annual_prem_xh_c)::DECIMAL(22, 2) AS annual_prem_xh,
        (annual_prem_xo_a + annual_prem_xo_c)::DECIMAL(22, 2) AS annual_prem_xo,
        (annual_prem_a + annual_prem_c)::DECIMAL(22, 2) AS annual_prem,
        (sum_assured_a + sum_assured_c)::DECIMAL(22, 2) AS sum_assured,
        (val_units_a + val_units_c)::DECIMAL(22, 2) AS val_units,
        (init_sa_a + init_sa_c)::DECIMAL(22, 2) AS init_sa,
        (ure_tt_unt::DECIMAL(22, 5) + no_unit_c)::DECIMAL(22, 5) AS no_unit
    FROM parts
)
