WITH {{this_month}},
{{pairs}}
SELECT polno, plan, packcode, coalesce(rpul_packcode, packcode) AS package_code
FROM inforce LEFT JOIN pairs USING (polno)
