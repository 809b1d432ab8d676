-- The rows of `book` with normalised text and the fields that many jobs derive.
normalised AS (
    SELECT * REPLACE (
        upper(rtrim(packcode, ' ')) AS packcode, upper(rtrim(plan, ' ')) AS plan,
        upper(rtrim(partner, ' ')) AS partner, upper(rtrim(ppstat, ' ')) AS ppstat,
        upper(rtrim(mode, ' ')) AS mode, upper(rtrim(sex, ' ')) AS sex,
        upper(rtrim(branchcode, ' ')) AS branchcode)
    FROM book
),
decoded AS (
    SELECT *,
        CASE mode WHEN 'S' THEN 1 WHEN 'Y' THEN 1 WHEN 'H' THEN 2 WHEN 'Q' THEN 4
                  WHEN 'M' THEN 12 END AS mode_freq,
        if(plan LIKE '%TD', 1, mode_freq) AS freq,
        substr(plan, 3, 2) AS kind,
        if(doi BETWEEN 10000000 AND 99999999, doi, NULL) AS doi8,
        if(dob1 BETWEEN 10000000 AND 99999999, dob1, NULL) AS dob8
    FROM normalised
),
components AS (
    SELECT *,
        try_strptime(doi8::VARCHAR, '%Y%m%d')::DATE AS entry_date,
        try_strptime(dob8::VARCHAR, '%Y%m%d')::DATE AS birth_date,
        doi8 // 10000 - dob8 // 10000 AS year_gap,
        doi8 % 10000 - dob8 % 10000 AS day_gap,
        dob8 // 10000 < 1940 AND dob8 // 100 % 100 < 4 AS born_early,
        year_gap + CASE WHEN born_early OR day_gap <= -600 THEN -1
                        WHEN day_gap >= 600 THEN 1 ELSE 0 END AS age,
        year_gap + CASE WHEN day_gap < -600 THEN -1
                        WHEN day_gap >= 600 THEN 1 ELSE 0 END AS age_corrected,
        ((floor(op)::DECIMAL(22, 2) + ehp + eop) * freq)::DECIMAL(22, 2) AS prem,
        ((op::DECIMAL(22, 2) + ehp + eop) * freq)::DECIMAL(22, 2) AS prem_unrounded,
        round(init_sa)::DECIMAL(22, 2) AS init_whole,
        round(cur_sa)::DECIMAL(22, 2) AS cur_whole
    FROM decoded
),
inforce AS (FROM components WHERE ppstat = 'IF')
