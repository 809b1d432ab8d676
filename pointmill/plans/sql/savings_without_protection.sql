WITH {{this_month}}
SELECT * EXCLUDE (val_month) FROM normalised
WHERE ppstat = 'IF'
WINDOW policy AS (PARTITION BY polno)
QUALIFY bool_or(plan = 'R7SD') OVER policy AND NOT bool_or(plan = 'R7PD') OVER policy
