-- Policies with both riders, their regular bases, and every pair of base and illness rider.
candidates AS (
    SELECT val_month, polno FROM inforce
    WHERE partner = 'SC' AND packcode IN ('RU5', 'RU6')
    GROUP BY ALL
    HAVING bool_or(plan LIKE 'HI%' AND init_sa >= 10000) AND bool_or(plan LIKE 'CM%')
),
regular_bases AS (
    SELECT *, ((op::DECIMAL(22, 2) + ehp + eop) * mode_freq)::DECIMAL(22, 2) AS base_prem,
        if(base_prem < 500000, 'B', if(base_prem >= 2000000, 'D', 'C')) AS suffix
    FROM inforce SEMI JOIN candidates USING (val_month, polno)
    WHERE kind = 'LD' AND partner = 'SC' AND mode <> 'S'
),
pairs AS (
    SELECT val_month, polno,
        (rider.init_sa < 3 * base_prem AND rider.init_sa < 10000000) IS TRUE AS too_low,
        if(too_low, NULL, rider.packcode || suffix) AS rpul_packcode
    FROM inforce rider JOIN regular_bases USING (val_month, polno)
    WHERE rider.plan LIKE 'CM%'
)
