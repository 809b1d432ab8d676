WITH lines AS (
    SELECT DISTINCT file_name, line_no, string_split(line_text, '|') AS fields
    FROM extract_lines WHERE line_text IS NULL OR line_text NOT LIKE '#%'
),
read AS (
    SELECT file_name, line_no, fields,
        [nullif(upper(rtrim(f, ' ')), '') FOR f IN fields] AS t,
        [nullif(trim(f, ' '), '') FOR f IN fields] AS n
    FROM lines
),
judged AS (
    SELECT *, CASE
        WHEN len(fields) IS DISTINCT FROM 27 THEN 'field_count'
        WHEN list_bool_or([
            f IS NOT NULL AND CASE
                WHEN i IN (2, 3, 4, 5, 6, 7, 27) THEN false
                WHEN i = 1 THEN f NOT SIMILAR TO '-?[0-9]+' OR try_cast(f AS BIGINT) IS NULL
                WHEN i IN (8, 9, 10, 12, 13, 25)
                    THEN f NOT SIMILAR TO '-?0*[0-9]{1,16}(\.[0-9]{1,2})?'
                WHEN i IN (23, 24) THEN f NOT SIMILAR TO '-?0*[0-9]{1,13}(\.[0-9]{1,5})?'
                ELSE f NOT SIMILAR TO '-?[0-9]+' OR try_cast(f AS INT) IS NULL END
            FOR f, i IN n]) THEN 'bad_number'
        WHEN n[1] IS NULL THEN 'no_polno'
        ELSE 'loaded' END AS outcome
    FROM read
),
kept AS (
    SELECT file_name, line_no, outcome,
        if(outcome = 'loaded', t, NULL) AS t, if(outcome = 'loaded', n, NULL) AS n
    FROM judged
)
SELECT file_name, line_no, outcome, n[1]::BIGINT AS polno, t[2] AS packcode, t[3] AS plan,
    t[4] AS partner, t[5] AS ppstat, t[6] AS mode, t[7] AS sex,
    n[8]::DECIMAL(18, 2) AS op, n[9]::DECIMAL(18, 2) AS ehp, n[10]::DECIMAL(18, 2) AS eop,
    n[11]::INT AS sub_risk, n[12]::DECIMAL(18, 2) AS init_sa, n[13]::DECIMAL(18, 2) AS cur_sa,
    n[14]::INT AS doi, n[15]::INT AS dob1, n[16]::INT AS iss_dte, n[17]::INT AS eff_dte,
    n[18]::INT AS key_dte, n[19]::INT AS next_due, n[20]::INT AS exp_dte,
    n[21]::INT AS term, n[22]::INT AS term2,
    n[23]::DECIMAL(18, 5) AS ure_tt_unt, n[24]::DECIMAL(18, 5) AS ure_tt_uv,
    n[25]::DECIMAL(18, 2) AS ure_coi, n[26]::INT AS att_age, t[27] AS branchcode
FROM kept
