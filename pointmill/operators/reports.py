"""Summary reports on one month's business and its output tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointmill.functions import codes
from pointmill.functions.amounts import is_single_payment
from pointmill.functions.columns import (
    first_matching_label,
    alias_columns,
    count_distinct_policies,
    row_count,
    total,
    sum_or_zero,
)
from pointmill.operators.fields import fields
from pointmill.operators.lookups import (
    Lookups,
    with_channel,
    with_distributor,
    with_lookups,
)
from pointmill.schemas import TOTAL_UNITS
from pointmill.settings import STANDARD_BASIS, Basis

AGE_BAND_YEARS = 5


def filter_by_start_year(inforce: DataFrame, year: int) -> DataFrame:
    """Return components whose YYYYMMDD start date is in `year`, using a range to allow pushdown."""
    return inforce.filter(F.col("doi").between(year * 10_000, year * 10_000 + 9_999))


def inforce_summary(
    inforce: DataFrame, lookups: Lookups, basis: Basis = STANDARD_BASIS
) -> DataFrame:
    """Roll up components, policies, premium and cover to 'model', 'channel' and 'total' grains.

    The distinct policy count shuffles one row per policy and group. To keep those rows narrow,
    amounts are summed in a separate scan, which pre-aggregates them by model before any shuffle.
    """
    exprs = fields(basis)
    grain = first_matching_label(
        {"total": F.grouping("spcode") == 1, "channel": F.grouping("filename") == 1},
        "model",
    )
    sums = [
        F.sum(name).alias(name) for name in ("component_count", "annual_prem", "cur_sa")
    ]
    enriched = with_lookups(inforce, lookups).withColumns(
        {
            "filename": exprs.filename,
            "component_count": F.lit(1),
            "annual_prem": exprs.annual_prem,
        }
    )
    model_totals = enriched.groupBy("spcode", "filename").agg(*sums)
    amounts = model_totals.rollup("spcode", "filename").agg(grain.alias("grain"), *sums)
    policy_counts = enriched.rollup("spcode", "filename").agg(
        *alias_columns(grain=grain, policy_count=count_distinct_policies())
    )
    # A rollup of an empty DataFrame has no grand total, so add a row with zero counts.
    empty_total = inforce.sparkSession.range(1).selectExpr(
        "'total' AS grain", "0L AS component_count", "0L AS policy_count"
    )
    return (
        amounts.unionByName(policy_counts, allowMissingColumns=True)
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", "spcode", "filename")
        .agg(
            *(F.sum(name).alias(name) for name in ("component_count", "policy_count")),
            *(total(name).alias(name) for name in ("annual_prem", "cur_sa")),
        )
    )


def summarise_new_business_by_channel(
    inforce: DataFrame,
    distributors: DataFrame,
    channels: DataFrame,
    valuation_year: int,
    basis: Basis = STANDARD_BASIS,
) -> DataFrame:
    """Summarise the year's new business by channel and entry month, with year-to-date premium."""
    exprs = fields(basis)
    is_single_premium = is_single_payment(F.col("mode"), F.col("plan"))
    aggs = alias_columns(
        component_count=row_count(),
        policy_count=count_distinct_policies(),
        single_prem=sum_or_zero(F.when(is_single_premium, exprs.annual_prem)),
        regular_prem=sum_or_zero(F.when(~is_single_premium, exprs.annual_prem)),
    )
    ytd_window = Window.partitionBy("spcode").orderBy("entry_month")
    return (
        with_channel(
            with_distributor(
                filter_by_start_year(inforce, valuation_year), distributors
            ),
            channels,
        )
        .groupBy("spcode", exprs.entry_month.alias("entry_month"))
        .agg(*aggs)
        .withColumn(
            "ytd_prem", F.sum(F.expr("single_prem + regular_prem")).over(ytd_window)
        )
    )


def group_into_cells(inforce: DataFrame, basis: Basis = STANDARD_BASIS) -> DataFrame:
    """Group similar risks into cells weighted by component count, preserving their totals."""
    exprs = fields(basis)
    cell_keys = alias_columns(
        prem_freq=exprs.prem_freq,
        entry_year=exprs.entry_year,
        age_band=exprs.age_at_entry - F.pmod(exprs.age_at_entry, AGE_BAND_YEARS),
    )
    totals = alias_columns(
        init_pols_if=row_count(),
        annual_prem=total(exprs.annual_prem),
        cur_sa=total("cur_sa"),
        ure_tt_uv=total("ure_tt_uv", TOTAL_UNITS),
    )
    return inforce.groupBy("plan", "sex", *cell_keys).agg(*totals)


def summarise_policies(inforce: DataFrame, basis: Basis = STANDARD_BASIS) -> DataFrame:
    """Return one row per policy with its distinct plans, premium by cover type and fund value."""
    plan = F.col("plan")
    premium = F.col("annual_prem")
    cover_type = first_matching_label(
        {"base": codes.is_base(plan), "topup": codes.is_topup(plan)}, "other"
    )
    premiums = {
        f"{name}_prem": sum_or_zero(F.when(F.col("kind") == name, premium))
        for name in ("base", "topup", "other")
    }
    aggs = alias_columns(
        component_count=row_count(),
        # The set is bounded by the number of products, however many rows the policy has.
        plan_list=F.array_join(F.sort_array(F.collect_set(plan)), ","),
        **premiums,
        fund_value=sum_or_zero("ure_tt_uv", TOTAL_UNITS),
    )
    enriched = inforce.withColumns(
        {"kind": cover_type, "annual_prem": fields(basis).annual_prem}
    )
    return enriched.groupBy("polno").agg(*aggs)


def compute_table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct policies in each named table, including empty tables."""
    counts = alias_columns(
        row_count=row_count(), policy_count=count_distinct_policies()
    )
    table_counts = (
        table.agg(F.lit(name).alias("output_table"), *counts)
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, table_counts)


def compute_snapshot_totals(snapshots: DataFrame) -> DataFrame:
    """Compute the row count, policy count, cover and fund value of each month's extract."""
    totals = alias_columns(
        row_count=row_count(),
        policy_count=count_distinct_policies(),
        cur_sa=total("cur_sa"),
        ure_tt_uv=total("ure_tt_uv", TOTAL_UNITS),
    )
    return snapshots.groupBy("val_month").agg(*totals)


def count_model_points(points: DataFrame, group_col: str) -> DataFrame:
    """Count model points, distinct policies and new-business points by `group_col`."""
    counts = alias_columns(
        point_count=row_count(),
        policy_count=count_distinct_policies(),
        new_business_count=F.expr("count_if(nb_ind = 1)"),
    )
    return points.groupBy(group_col).agg(*counts)
