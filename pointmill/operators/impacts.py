"""Impact analyses for alternative rules and settings. Each analysis scans its input once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmill.functions import products
from pointmill.functions.ages import legacy_exception_reason
from pointmill.functions.amounts import payments_per_year
from pointmill.functions.codes import is_topup
from pointmill.functions.columns import (
    any_of,
    prevent_filter_pushdown,
    alias_columns,
    count_distinct_policies,
    row_count,
    total,
)
from pointmill.operators.fields import fields
from pointmill.operators.lookups import with_distributor, with_model
from pointmill.settings import STANDARD_BASIS, AgeRule, Basis

ALLOCATION_LEVELS = tuple(range(100_000, 1_000_001, 100_000))


def compute_rounding_impact(inforce: DataFrame) -> DataFrame:
    """Compare premium and cover per plan with and without rounding, and count affected rows."""
    rounded = fields(Basis(rounding=True))
    unrounded = fields(Basis(rounding=False))
    comparison_columns = {
        "annual_prem_on": rounded.annual_prem,
        "annual_prem_off": unrounded.annual_prem,
        "init_sa_on": rounded.init_sa,
        "init_sa_off": unrounded.init_sa,
        "cur_sa_on": rounded.cur_sa,
        "cur_sa_off": unrounded.cur_sa,
    }
    is_changed = any_of(
        *(
            F.expr(f"{name}_on != {name}_off")
            for name in ("annual_prem", "init_sa", "cur_sa")
        )
    )
    totals = {name: total(name) for name in comparison_columns}
    return (
        inforce.withColumns(comparison_columns)
        .groupBy("plan")
        .agg(
            *alias_columns(
                component_count=row_count(),
                changed_count=F.count_if(is_changed),
                **totals,
            )
        )
    )


def compute_age_rule_impact(inforce: DataFrame) -> DataFrame:
    """Summarise entry age increases under the corrected age rule, by plan, cause and age change."""
    corrected_age = fields(Basis(age_rule=AgeRule.CORRECTED)).age_at_entry
    legacy_age = fields(Basis(age_rule=AgeRule.LEGACY)).age_at_entry
    aggregations = alias_columns(
        component_count=row_count(),
        policy_count=count_distinct_policies(),
        cur_sa=total("cur_sa"),
    )
    return (
        inforce.withColumn(
            "cause", legacy_exception_reason(F.col("doi"), F.col("dob1"))
        )
        .filter("cause IS NOT NULL")
        .withColumn("age_change", prevent_filter_pushdown(corrected_age - legacy_age))
        .filter("age_change != 0")
        .groupBy("plan", "cause", "age_change")
        .agg(*aggregations)
    )


def compute_topup_mode_impact(
    inforce: DataFrame, basis: Basis = STANDARD_BASIS
) -> DataFrame:
    """Summarise top-ups miscoded as instalments and the premium overstatement if annualised."""
    payment = fields(basis).payment
    extra_payments = payments_per_year(F.col("mode")) - 1
    aggregations = alias_columns(
        component_count=row_count(),
        policy_count=count_distinct_policies(),
        annual_prem=total(payment),
        overstated_prem=total(payment * extra_payments),
    )
    miscoded = inforce.filter(is_topup(F.col("plan")) & (extra_payments > 0))
    return miscoded.groupBy("partner", "mode").agg(*aggregations)


def compute_allocation_sensitivity(
    inforce: DataFrame,
    distributors: DataFrame,
    product_models: DataFrame,
    basis: Basis = STANDARD_BASIS,
    levels: Sequence[int] = ALLOCATION_LEVELS,
) -> DataFrame:
    """Count components at each percentage and sum allocated premium, per allocation level.

    Components are pre-aggregated by the lowest level that would give them the low percentage, so
    only those few aggregate rows are exploded across all levels.
    """
    derived, levels = fields(basis), sorted(levels)
    model = F.col("filename")
    premium = F.col("annual_prem")
    low = products.LOW_ALLOCATION_PC
    high = products.HIGH_ALLOCATION_PC
    low_threshold = F.coalesce(
        *(
            F.when(products.is_low_allocation(model, premium, level), level)
            for level in levels
        )
    )
    threshold_totals = (
        with_model(with_distributor(inforce, distributors), product_models)
        .select(
            *alias_columns(filename=derived.filename, annual_prem=derived.annual_prem)
        )
        .groupBy(low_threshold.alias("low_from"))
        .agg(*alias_columns(n=row_count(), premium=F.sum(premium)))
    )
    # A zero-count placeholder row ensures every level appears even when the input is empty.
    placeholder = inforce.sparkSession.range(1).selectExpr("0L AS n")
    return (
        threshold_totals.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("alloc_level", F.explode(F.lit(levels)))
        .withColumn("pc", F.expr(f"IF(alloc_level >= low_from, {low}, {high})"))
        .groupBy("alloc_level")
        .agg(
            F.expr(f"sum(IF(pc = {low}, n, 0)) AS rows_at_{low}"),
            F.expr(f"sum(IF(pc = {high}, n, 0)) AS rows_at_{high}"),
            F.expr("sum(premium * CAST(pc * 0.01 AS DECIMAL(3, 2))) AS allocated_prem"),
        )
    )
