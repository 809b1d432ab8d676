WITH {{this_month}}
SELECT polno, plan, doi, dob1, age AS age_at_entry, age_corrected FROM inforce
