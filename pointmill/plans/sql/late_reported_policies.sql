WITH {{this_month}}
SELECT polno, min(doi) FILTER (entry_date IS NOT NULL) AS first_doi,
    ((val_month // 100 - first_doi // 10000) * 12 + val_month % 100 - first_doi // 100 % 100)
        AS months_late,
    first_doi // 10000 < val_month // 100 AS misses_new_business, count(*) AS component_count
FROM inforce ANTI JOIN (SELECT polno FROM prior_components) USING (polno)
GROUP BY polno, val_month HAVING months_late >= 1
