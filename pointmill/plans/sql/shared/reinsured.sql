-- The rows of `to_reinsure` with the treaty applied to their `sum_assured`.
reinsured AS (
    SELECT *,
        (plan LIKE 'CM%' OR (plan = 'R1LD' AND sum_assured > 2500000) IS TRUE)::INT AS re_ind,
        (sum_assured * 100)::HUGEINT AS cents,
        CASE WHEN re_ind = 0 THEN 0
             -- Millionths of a percent, halves up, in whole numbers.
             WHEN plan = 'R1LD' THEN ((cents - 250000000) * 200000000 + cents) // (2 * cents) / 1e6
             WHEN sum_assured > 2000000 THEN 100 - 1e8 / sum_assured
             WHEN sum_assured <> 0 THEN 50 END::DOUBLE AS rpr_reass_pc
    FROM to_reinsure
)
