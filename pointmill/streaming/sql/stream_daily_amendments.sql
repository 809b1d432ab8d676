SELECT amended_at::DATE AS amend_date, change_kind, count(*) AS row_count,
    count(DISTINCT amend_no) AS amendment_count, count(DISTINCT polno) AS policy_count,
    count(*) FILTER (sent_at > amended_at + INTERVAL 24 HOURS) AS late_rows
FROM (SELECT DISTINCT * FROM policy_amendments) GROUP BY ALL
