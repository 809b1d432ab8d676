WITH {{latest}},
marked AS (SELECT *, change_kind = 'U' AND upper(rtrim(ppstat, ' ')) = 'IF' AS is_live FROM latest)
SELECT polno, amend_no, bool_or(change_kind = 'D') AS is_deleted,
    count(*) FILTER (change_kind = 'U') AS component_count,
    count(*) FILTER (is_live) AS inforce_count,
    coalesce(sum(cur_sa) FILTER (is_live), 0) AS cur_sa
FROM marked GROUP BY ALL
