WITH {{this_month}},
{{lookups}},
{{precheck}}
SELECT partner, count(*) AS checked_count,
    (SELECT count(*) FROM failed WHERE partner IS NOT DISTINCT FROM checked.partner) AS failed_count
FROM checked GROUP BY partner
