WITH {{this_month}},
{{lookups}}
SELECT polno, plan,
    (floor(op)::DECIMAL(22, 2) * freq)::DECIMAL(22, 2) AS annual_prem_b,
    (ehp::DECIMAL(22, 2) * freq)::DECIMAL(22, 2) AS annual_prem_xh,
    (eop::DECIMAL(22, 2) * freq)::DECIMAL(22, 2) AS annual_prem_xo,
    sub_risk AS annual_prem_xh_pc, 0 AS annual_prem_xo_pc, prem AS annual_prem,
    if(prem < 500000 AND filename IS DISTINCT FROM 'U_SULT', 95, 97) AS alloc_pc
FROM modelled
