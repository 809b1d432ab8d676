WITH RECURSIVE {{this_month}},
covers AS (SELECT cur_whole::HUGEINT AS s FROM inforce WHERE plan = 'R1LD' AND cur_whole > 0),
-- Bisection: the answer lies from low to high.
search(target_pc, low, high) AS (
    SELECT unnest([5, 10, 20, 30, 40, 50]), 0::HUGEINT, (SELECT max(s) FROM covers)
    UNION ALL
    SELECT target_pc, if(is_met, low, middle + 1), if(is_met, middle, high)
    FROM (
        SELECT *, (low + high) // 2 AS middle,
            (SELECT 100 * sum(greatest(s - (low + high) // 2, 0)) <= target_pc * sum(s) FROM covers)
                AS is_met
        FROM search WHERE low < high
    )
)
SELECT target_pc, low::BIGINT AS retention,
    (SELECT sum(greatest(s - low, 0)) FROM covers)::DECIMAL(38, 2) AS ceded_sa,
    (SELECT count(*) FROM covers WHERE s > low) AS reinsured_count
FROM search WHERE low = high
