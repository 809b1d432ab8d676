WITH {{this_month}},
rates AS (
    SELECT plan, sex, att_age, ln(ure_coi / cur_sa) AS y FROM inforce
    WHERE plan IS NOT NULL AND att_age IS NOT NULL AND sex IN ('M', 'F')
        AND sub_risk = 0 AND ure_coi > 0 AND cur_sa > 0
)
SELECT plan, sex, count(*) AS row_count,
    if(count(DISTINCT att_age) > 1, regr_slope(y, att_age), NULL) AS slope,
    exp(regr_intercept(y, att_age) + 40 * slope) AS rate_at_40
FROM rates GROUP BY plan, sex
