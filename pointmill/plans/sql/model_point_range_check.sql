WITH {{this_month}},
{{rounded_points}}
SELECT polno, product, filename, annual_prem, sum_assured, age_at_entry, pol_term_y, prem_paybl_y,
    concat_ws(',',
        if(filename <> '', NULL, 'no_model'),
        if(annual_prem > 0, NULL, 'bad_premium'),
        if(sum_assured > 0, NULL, 'bad_cover'),
        if(age_at_entry BETWEEN 0 AND 120, NULL, 'bad_age'),
        if(pol_term_y > 0, NULL, 'bad_term'),
        if(prem_paybl_y > 0, NULL, 'bad_payment_term')) AS reasons
FROM points WHERE reasons <> ''
