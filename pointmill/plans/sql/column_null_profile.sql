WITH {{this_month}},
as_text AS (
    SELECT partner AS seller, COLUMNS(* EXCLUDE (val_month))::VARCHAR
    FROM normalised WHERE ppstat = 'IF'
),
cells AS (
    FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (seller))))
)
SELECT seller AS partner, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (if(
        column_name IN ('packcode', 'plan', 'partner', 'ppstat', 'mode', 'sex', 'branchcode'),
        cell = '', try_cast(cell AS DOUBLE) = 0)) AS blank_count
FROM cells GROUP BY ALL
