WITH {{this_month}},
{{pairs}}
SELECT polno FROM candidates
