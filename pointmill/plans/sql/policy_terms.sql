WITH {{this_month}},
{{lookups}}
SELECT polno, plan, age AS age_at_entry, pol_term_y, prem_paybl_y FROM modelled WHERE plan <> 'R7SD'
