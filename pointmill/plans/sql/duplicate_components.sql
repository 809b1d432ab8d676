WITH {{this_month}}
SELECT * EXCLUDE (val_month), count(*) AS copies
FROM normalised WHERE ppstat = 'IF' GROUP BY ALL HAVING copies > 1
