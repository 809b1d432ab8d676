checked AS (
    SELECT i.polno, i.packcode AS packcode_orig, i.plan, i.partner, i.branchcode, i.ppstat,
        c.spcode, m.*
    FROM inforce i
    LEFT JOIN dists d ON d.partner = i.partner
    LEFT JOIN channels c ON c.dist = d.dist
    LEFT JOIN models m ON m.packcode = i.packcode AND m.product = i.plan AND m.dist = d.dist
    WHERE i.plan <> 'R7SD'
),
failed AS (FROM checked EXCEPT ALL FROM checked WHERE COLUMNS(*) IS NOT NULL)
