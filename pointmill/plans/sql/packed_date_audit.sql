WITH {{this_month}},
cells AS (
    FROM (SELECT doi, dob1, iss_dte, eff_dte, key_dte, next_due, exp_dte FROM inforce)
    UNPIVOT INCLUDE NULLS (packed FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
    CASE WHEN packed IS NULL THEN 'missing'
         WHEN packed IN (0, 99999999) THEN 'placeholder'
         WHEN packed NOT BETWEEN 10000000 AND 99999999 THEN 'wrong_length'
         WHEN packed // 10000 BETWEEN 2400 AND 2699 THEN 'other_era'
         WHEN try_strptime(packed::VARCHAR, '%Y%m%d') IS NULL THEN 'impossible'
         ELSE 'valid' END AS verdict,
    count(*) AS row_count, min(packed) AS lowest, max(packed) AS highest
FROM cells GROUP BY ALL
