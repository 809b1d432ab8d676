WITH {{this_month}},
priced AS (
    SELECT polno, plan, ure_tt_unt, ure_tt_uv, ure_tt_uv::DOUBLE / ure_tt_unt::DOUBLE AS unit_price
    FROM inforce WHERE plan IS NOT NULL AND ure_tt_unt > 0 AND ure_tt_uv > 0
)
SELECT *, median(unit_price) OVER (PARTITION BY plan) AS median_price FROM priced
QUALIFY unit_price > 10 * median_price OR unit_price < median_price / 10
