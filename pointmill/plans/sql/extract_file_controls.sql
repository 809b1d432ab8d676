WITH files AS (
    SELECT file_name,
        count(DISTINCT line_no) FILTER (line_text IS NULL OR line_text NOT LIKE '#%') AS data_lines,
        (arg_max(line_text[6:], line_no)
            FILTER (regexp_full_match(line_text, '#END\|[0-9]{1,18}')))::BIGINT AS declared_lines,
        count(*) - count(DISTINCT line_no) AS repeated_lines
    FROM extract_lines GROUP BY ALL
)
SELECT *, CASE WHEN declared_lines IS NULL THEN 'no_trailer'
               WHEN declared_lines = data_lines THEN 'complete'
               ELSE 'count_mismatch' END AS verdict
FROM files
