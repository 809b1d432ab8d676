WITH {{this_month}}
SELECT * EXCLUDE (val_month) FROM normalised WHERE ppstat = 'IF'
