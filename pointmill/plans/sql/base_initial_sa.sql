WITH {{this_month}},
{{base_sums}}
SELECT polno, base_sa AS init_sa FROM base_sums
