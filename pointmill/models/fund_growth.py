"""Solve for the annual growth implied by a component's scheduled premiums and fund value.

Let x be the log of the growth factor. The log of the accumulated premiums is convex and
increasing in x, so Newton's method converges to the root from above without overshooting.
The solver runs per row inside the JVM and sums the payments as a geometric series, so its cost
is independent of the number of payments.
"""

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.functions.amounts import is_single_payment, payments_per_year
from pointmill.functions.columns import prevent_filter_pushdown, alias_columns
from pointmill.functions.dates import months_before

MONTHS_IN_FORCE_RANGE = (12, 1200)
GROWTH_FACTOR_BOUNDS = (0.1, 3.0)

MAX_NEWTON_STEPS = 16
CONVERGENCE_TOLERANCE = 1e-8
ROUNDING_ERROR = 1e-13

# Below this, the geometric series is 0/0 to machine precision, so its Taylor expansion is used.
ZERO_GROWTH_TOLERANCE = 1e-8


def compute_implied_growth(inforce: DataFrame, valuation_month: int) -> DataFrame:
    """Compute `payment_count` and `growth_factor` for each eligible component.

    Components need a positive premium, a positive fund value and at least a year in force.
    The factor is null if there is no solution within `GROWTH_FACTOR_BOUNDS`.
    """
    mode = F.col("mode")
    months = F.col("months")
    # Model a single premium as a schedule whose second payment is not yet due.
    interval = F.when(is_single_payment(mode, F.col("plan")), months + 1).otherwise(
        (12 / payments_per_year(mode)).cast("int")
    )
    schedules = (
        inforce.filter("op > 0 AND ure_tt_uv > 0")
        .withColumn(
            "months",
            prevent_filter_pushdown(
                months_before(F.col("doi"), F.lit(valuation_month))
            ),
        )
        .filter(months.between(*MONTHS_IN_FORCE_RANGE))
        .withColumn("gap", prevent_filter_pushdown(interval))
        .filter("gap IS NOT NULL")
        .selectExpr(
            "*",
            "int(months div gap) + 1 AS payment_count",
            "gap / 12 AS years_apart",
            "months % gap / 12 AS years_since_last",
            "ln(double(ure_tt_uv) / double(op)) AS log_target",
        )
    )
    output_columns = ["polno", "plan", "doi", "op", "ure_tt_uv", "payment_count"]
    return schedules.select(
        *output_columns, _solve_growth_factor().alias("growth_factor")
    )


@cache
def _solve_growth_factor() -> Column:
    payment_count, interval, years_since_last, log_target = map(
        F.col, ("payment_count", "years_apart", "years_since_last", "log_target")
    )
    span = payment_count * interval
    mean_years = years_since_last + (span - interval) / 2

    def residual(x: Column) -> Column:
        """Return the log of the accumulated premiums minus the log of the fund value."""
        series = x * years_since_last + F.log(F.expm1(span * x) / F.expm1(interval * x))
        expansion = F.log(payment_count) + x * mean_years
        return (
            F.when(F.abs(x) < ZERO_GROWTH_TOLERANCE, expansion).otherwise(series)
            - log_target
        )

    def derivative(x: Column) -> Column:
        series = (
            years_since_last
            - span / F.expm1(-span * x)
            + interval / F.expm1(-interval * x)
        )
        return F.when(F.abs(x) < ZERO_GROWTH_TOLERANCE, mean_years).otherwise(series)

    lower_bound, upper_bound = map(math.log, GROWTH_FACTOR_BOUNDS)

    def build_state(x: Column, previous: Column) -> Column:
        # There is no root if the fund is below the last premium; x then stops out of bounds.
        return F.struct(
            *alias_columns(x=F.greatest(x, F.lit(lower_bound - 1)), previous=previous)
        )

    def newton_step(state: Column, _: Column) -> Column:
        x = state["x"]
        converged = F.abs(x - state["previous"]) < CONVERGENCE_TOLERANCE
        return F.when(converged, state).otherwise(
            build_state(x - residual(x) / derivative(x), x)
        )

    def to_growth_factor(state: Column) -> Column:
        in_range = state["x"].between(
            lower_bound - ROUNDING_ERROR, upper_bound + ROUNDING_ERROR
        )
        return F.when(in_range, F.exp(state["x"]))

    # The initial guess assumes all premiums were paid at their mean date, which can only
    # overestimate the growth.
    initial = build_state(
        (log_target - F.log(payment_count)) / mean_years, F.lit(math.inf)
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), MAX_NEWTON_STEPS),
        initial,
        newton_step,
        to_growth_factor,
    )
