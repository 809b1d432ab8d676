WITH {{this_month}},
{{pairs}},
scheme AS (FROM inforce WHERE partner = 'SC' AND packcode IN ('RU5', 'RU6'))
SELECT DISTINCT polno, CASE
    WHEN polno NOT IN (SELECT polno FROM scheme WHERE plan LIKE 'HI%') THEN 'no_hospital_rider'
    WHEN polno NOT IN (SELECT polno FROM scheme WHERE plan LIKE 'HI%' AND init_sa >= 10000)
        THEN 'hospital_too_low'
    WHEN polno NOT IN (SELECT polno FROM scheme WHERE plan LIKE 'CM%') THEN 'no_illness_rider'
    WHEN polno NOT IN (SELECT polno FROM pairs) THEN 'no_regular_base'
    WHEN polno NOT IN (SELECT polno FROM pairs WHERE NOT too_low) THEN 'illness_too_low'
    ELSE 'eligible' END AS verdict
FROM scheme
