"""Approximate summaries of the portfolio: quantiles, distinct policy counts and a sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from pointmill.functions.columns import alias_columns, row_count
from pointmill.operators.ordering import top_n_per_group
from pointmill.schemas import LONG, TEXT, columns

COVER_PERCENTILES = (25, 50, 75, 90, 99)

# The KLL sketch is exact up to this many values; beyond that, its rank error is about 0.05%.
QUANTILE_SKETCH_SIZE = 8192

# HLL sketches with 2**14 registers use at most 16 KB and have a standard error of 0.8%.
SKETCH_BITS = 14
POLICY_SKETCHES_SCHEMA = columns(
    partner=TEXT, component_count=LONG, sketch=BinaryType()
)

SAMPLES_PER_STRATUM = 10


def estimate_cover_quantiles(
    inforce: DataFrame, percentiles: Sequence[int] = COVER_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the current sum assured for each plan.

    The sketch stores integer cents, so each percentile exactly matches one of the input amounts.
    """
    sketch = F.kll_sketch_agg_bigint(
        F.expr("bigint(cur_sa * 100)"), QUANTILE_SKETCH_SIZE
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([pct / 100 for pct in percentiles])
    )
    by_pct = F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    return (
        inforce.filter("cur_sa IS NOT NULL")
        .groupBy("plan")
        .agg(*alias_columns(value_count=row_count(), by_pct=by_pct))
        .selectExpr("plan", "value_count", "explode(by_pct) AS (pct, cents)")
        .selectExpr(
            "plan",
            "pct",
            "value_count",
            "CAST(cents * 0.01 AS DECIMAL(18, 2)) AS cur_sa",
        )
    )


def build_policy_sketches(inforce_by_month: DataFrame) -> DataFrame:
    """Count components and build a mergeable HLL sketch of policies per month and partner."""
    aggregations = alias_columns(
        component_count=row_count(), sketch=F.hll_sketch_agg("polno", SKETCH_BITS)
    )
    return inforce_by_month.groupBy("val_month", "partner").agg(*aggregations)


def estimate_policy_counts_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct policy counts for each partner."""
    cumulative_window = Window.partitionBy("partner").orderBy("val_month")
    estimates = alias_columns(
        policies=F.hll_sketch_estimate("sketch"),
        policies_to_date=F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(cumulative_window)
        ),
    )
    return sketches.select("val_month", "partner", "component_count", *estimates)


def estimate_policy_counts_between(
    sketches: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Estimate each partner's distinct policy count over an inclusive range of months."""
    return (
        sketches.filter(F.col("val_month").between(first_month, last_month))
        .groupBy("partner")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("policies"))
    )


def stratified_sample(
    inforce: DataFrame, sample_size: int = SAMPLES_PER_STRATUM, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` policies uniformly from each (package, plan) stratum.

    Policies are ranked by a hash of the stratum and policy number, so the sample is deterministic
    regardless of row order or duplicate rows.
    """
    population = inforce.selectExpr(
        "struct(packcode, plan) AS stratum", "polno"
    ).distinct()
    hash_order = [F.xxhash64(F.lit(seed), "stratum", "polno"), "polno"]
    sampled = top_n_per_group(
        population, ["stratum"], hash_order, sample_size, "draw_no"
    )
    stratum_sizes = population.groupBy("stratum").agg(row_count().alias("stratum_size"))
    return sampled.join(stratum_sizes, "stratum").selectExpr(
        "stratum.*", "draw_no", "stratum_size", "polno"
    )
