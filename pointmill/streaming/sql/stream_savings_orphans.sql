WITH {{this_month}}
SELECT polno, count(*) AS savings_count, sum(ure_tt_uv) AS ure_tt_uv
FROM inforce ANTI JOIN (FROM inforce WHERE plan = 'R7PD') USING (polno)
WHERE plan = 'R7SD' GROUP BY ALL
