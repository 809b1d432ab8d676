WITH {{this_month}},
{{pairs}}
SELECT polno, rpul_packcode FROM pairs
