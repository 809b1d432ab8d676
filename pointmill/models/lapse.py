"""Logistic regression for the probability that an in-force policy exits within a month.

All risk factors are binary, so there are only a few dozen combinations regardless of the number
of policies. Spark aggregates exposure and exit counts per combination, which are sufficient
statistics for the fit.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.functions.amounts import is_single_payment
from pointmill.functions.columns import alias_columns, row_count
from pointmill.functions.dates import months_before
from pointmill.operators.fields import fields
from pointmill.operators.history import adjacent_month_value, aggregate_policy_months

LONG_ARREARS_MONTHS = 3
SETTLED_AFTER_MONTHS = 60

# L2 regularisation keeps the coefficients finite when all or none of a group's policies exit.
FACTOR_PENALTY = 1.0
INTERCEPT_PENALTY = 0.01
NEWTON_STEPS = 50
MAX_LOG_ODDS = 20


@cache
def risk_factors() -> dict[str, Column]:
    """Return binary (1.0 or 0.0) aggregates over a policy's in-force rows in one `val_month`."""
    month = F.col("val_month")
    is_regular = ~is_single_payment(F.col("mode"), F.col("plan"))
    months_overdue = F.max(F.when(is_regular, months_before(F.col("next_due"), month)))
    factors = {
        "pays_regularly": F.bool_or(is_regular),
        "pays_monthly": F.max(fields().prem_freq) == 12,
        "in_arrears": months_overdue >= 0,
        "long_in_arrears": months_overdue >= LONG_ARREARS_MONTHS,
        "is_settled": F.max(months_before(F.col("doi"), month)) >= SETTLED_AFTER_MONTHS,
    }
    return {
        name: F.when(condition, 1.0).otherwise(0.0)
        for name, condition in factors.items()
    }


def compute_exit_experience(
    inforce_by_month: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Count `exposed` policy months and next-month `exits` per combination of risk factors."""
    factors = risk_factors()
    return (
        aggregate_policy_months(inforce_by_month, months, **factors)
        .withColumn("leaves", adjacent_month_value("place", 1).isNull())
        .filter(f"place < {len(months) - 1}")
        .groupBy(*factors)
        .agg(*alias_columns(exposed=row_count(), exits=F.count_if("leaves")))
    )


def fit_exit_probability(experience: DataFrame) -> Column:
    """Fit the model and return the exit probability as an expression over the risk factors.

    Collects the output of `compute_exit_experience`, which has at most 32 rows.
    """
    *factors, _, _ = experience.columns
    cells = np.array(experience.collect(), float).reshape(-1, len(factors) + 2)
    design = np.insert(cells[:, :-2], 0, 1, axis=1)
    exposed = cells[:, -2]
    exits = cells[:, -1]
    penalty = np.diag([INTERCEPT_PENALTY] + [FACTOR_PENALTY] * len(factors))
    coefficients = np.zeros(len(penalty))
    for _ in range(NEWTON_STEPS):
        rate = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (exits - exposed * rate) - penalty @ coefficients
        hessian = design.T * (exposed * rate * (1 - rate)) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        # Damp the update, since full Newton steps overshoot when exits are rare.
        coefficients += step / max(1, np.abs(step).max())

    intercept, *slopes = coefficients.tolist()
    log_odds = sum(
        (F.col(name) * slope for name, slope in zip(factors, slopes)), F.lit(intercept)
    )
    clipped_log_odds = F.greatest(
        F.least(log_odds, F.lit(MAX_LOG_ODDS)), F.lit(-MAX_LOG_ODDS)
    )
    return 1 / (1 + F.exp(-clipped_log_odds))


def backtest(
    prior_inforce: DataFrame, months: Sequence[int], inforce: DataFrame
) -> DataFrame:
    """Score the policies in the last of `months` and label those absent from `inforce` as exited.

    `inforce` is used only for the labels and does not affect the scores.
    """
    probability = fit_exit_probability(compute_exit_experience(prior_inforce, months))
    retained_policies = inforce.selectExpr("polno", "true AS stayed").distinct()
    return (
        prior_inforce.filter(F.col("val_month").isin(list(months[-1:])))
        .groupBy("polno")
        .agg(*alias_columns(**risk_factors()))
        .join(retained_policies, "polno", "left")
        .select(
            "polno",
            *alias_columns(
                exited=F.col("stayed").isNull(), exit_probability=probability
            ),
        )
    )
