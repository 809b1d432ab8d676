"""Impute missing or invalid mortgage model point premiums with a log-linear model per month."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pointmill.functions.columns import map_values
from pointmill.operators.months import collect_by_month

IS_VALID = (
    "init_sa > 0 AND sex IN (0, 1)"
    " AND age_at_entry BETWEEN 0 AND 120 AND pol_term_y BETWEEN 0 AND 120"
)
LOG_RATE = "ln(double(annual_prem) / double(init_sa))"
REGRESSION_TERMS = ("1", "age_at_entry", "sex", "pol_term_y")


def fit_rates(points: DataFrame) -> dict[int, list[float]]:
    """Fit least-squares coefficients for `REGRESSION_TERMS` on each month's valid model points.

    A single aggregation builds the normal equations for all months, each a 4x4 system.
    Months without a unique solution are omitted.
    """
    xx_sums = [
        F.expr(f"sum({REGRESSION_TERMS[i]} * {REGRESSION_TERMS[j]}) AS xx_{i}_{j}")
        for i, j in combinations_with_replacement(range(len(REGRESSION_TERMS)), 2)
    ]
    xy_sums = [
        F.expr(f"sum({term} * {LOG_RATE}) AS xy_{i}")
        for i, term in enumerate(REGRESSION_TERMS)
    ]
    valid_points = points.filter(IS_VALID).filter("annual_prem > 0")
    equations = collect_by_month(
        valid_points.groupBy("val_month").agg(*xx_sums, *xy_sums)
    )
    fits = {month: _solve_normal_equations(sums) for month, sums in equations.items()}
    return {month: fit for month, fit in fits.items() if fit is not None}


def _solve_normal_equations(sums: Row) -> list[float] | None:
    indices = range(len(REGRESSION_TERMS))
    gram = [[sums[f"xx_{min(i, j)}_{max(i, j)}"] for j in indices] for i in indices]
    if _determinant(gram) == 0:
        return None
    return np.linalg.solve(
        np.array(gram, float), [sums[f"xy_{i}"] for i in indices]
    ).tolist()


def _determinant(matrix: list[list[int]]) -> int:
    """Compute the exact integer determinant, so rounding cannot affect the singularity check."""
    if not matrix:
        return 1
    first_row, *other_rows = matrix
    return sum(
        (-1) ** j * entry * _determinant([row[:j] + row[j + 1 :] for row in other_rows])
        for j, entry in enumerate(first_row)
    )


def estimate_premiums(points: DataFrame) -> DataFrame:
    """Return points with a null or non-positive premium, adding `estimated_prem` where possible."""
    rates = fit_rates(points)
    coefficients = (
        map_values(F.col("val_month"), rates)
        if rates
        else F.expr("array(double(NULL))")
    )
    log_rate = " + ".join(
        f"get(coefficients, {i}) * {term}" for i, term in enumerate(REGRESSION_TERMS)
    )
    return (
        points.filter("annual_prem IS NULL OR annual_prem <= 0")
        .withColumn("coefficients", coefficients)
        .selectExpr(
            "cert_no",
            "val_month",
            "annual_prem",
            f"IF({IS_VALID}, double(init_sa) * exp({log_rate}), NULL) AS estimated_prem",
        )
    )
