WITH {{this_month}},
compared AS (
    SELECT polno, packcode, partner, sex, dob1::VARCHAR AS dob1,
        if(plan LIKE '%TD', NULL, mode) AS mode
    FROM inforce
),
counted AS (
    SELECT polno, field_name, cell, count(*) AS n
    FROM compared UNPIVOT (cell FOR field_name IN (packcode, partner, sex, dob1, mode))
    GROUP BY ALL
)
SELECT polno, field_name, count(*) AS value_count, first(cell ORDER BY n DESC, cell) AS commonest,
    (sum(n) - max(n))::BIGINT AS deviating_rows
FROM counted GROUP BY ALL HAVING value_count > 1
