WITH {{all_months}},
bases AS (
    SELECT polno, val_month, dob1::VARCHAR AS dob1, doi::VARCHAR AS doi, sex
    FROM components WHERE kind IN ('LD', 'PD', 'SD')
),
agreed AS (
    SELECT polno, val_month, field_name, min(cell) AS cell
    FROM bases UNPIVOT (cell FOR field_name IN (dob1, doi, sex))
    GROUP BY ALL HAVING count(DISTINCT cell) = 1
)
SELECT now.polno, now.val_month, now.field_name, earlier.val_month AS prior_month,
    earlier.cell AS old_value, now.cell AS new_value
FROM agreed now
JOIN agreed earlier ON now.polno = earlier.polno AND now.field_name = earlier.field_name
    AND now.val_month > earlier.val_month
QUALIFY prior_month = max(prior_month) OVER (PARTITION BY now.polno, now.val_month, now.field_name)
    AND old_value <> new_value
