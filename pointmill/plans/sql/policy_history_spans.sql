WITH {{all_months}},
{{states}},
numbered AS (
    SELECT s.*, count(*) FILTER (unchanged.polno IS NULL)
        OVER (PARTITION BY s.polno ORDER BY s.val_month) AS span
    FROM states s JOIN months m USING (val_month)
    LEFT JOIN states unchanged ON unchanged.polno = s.polno AND unchanged.val_month = m.month_before
        AND unchanged.inforce_count = s.inforce_count AND unchanged.cur_sa = s.cur_sa
)
SELECT polno, min(val_month) AS from_month, max(val_month) AS to_month, inforce_count, cur_sa,
    max(val_month) = (FROM run) AS is_current
FROM numbered GROUP BY polno, span, inforce_count, cur_sa
