-- The rows of each policy's highest amendment, and the extract with them merged in.
latest AS (
    SELECT DISTINCT * FROM policy_amendments
    QUALIFY amend_no = max(amend_no) OVER (PARTITION BY polno)
),
amended AS (
    FROM policy_components ANTI JOIN policy_amendments USING (polno)
    UNION ALL BY NAME
    SELECT * EXCLUDE (row_id, change_kind, amended_at, sent_at) FROM latest WHERE change_kind = 'U'
)
