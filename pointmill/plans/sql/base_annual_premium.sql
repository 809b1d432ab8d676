WITH {{this_month}},
{{pairs}}
SELECT polno, packcode, plan, mode, base_prem,
    if(base_prem IS NULL, NULL, least(3 * base_prem, 10000000))::DECIMAL(24, 2) AS required_cover,
    suffix
FROM regular_bases
