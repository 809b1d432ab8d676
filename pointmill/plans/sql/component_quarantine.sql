WITH {{this_month}}
SELECT polno, plan, doi, concat_ws(',',
    if(plan IS NULL, 'no_plan', NULL),
    if(entry_date IS NULL, 'bad_doi', NULL),
    if(birth_date IS NULL, 'bad_dob1', NULL),
    if(birth_date > entry_date, 'born_after_entry', NULL),
    if(sex IN ('M', 'F'), NULL, 'bad_sex'),
    if(prem > 0, NULL, 'bad_premium'),
    if(cur_sa >= 0.50, NULL, 'bad_cover')) AS reasons
FROM inforce WHERE reasons <> ''
