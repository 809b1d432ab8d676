"""Ranks, running totals and medians that never sort a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pointmill.functions.columns import alias_columns, row_count
from pointmill.operators.skew import broadcast_if_small
from pointmill.workspace import materialise

BANDS_PER_MAGNITUDE = 256
BINS_PER_BRACKET = 4096
MAX_ROWS_TO_SORT = 100_000


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark limits each input partition to `n` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def magnitude_bucket(value: Column) -> Column:
    """Map `value` to a monotonic log-scale bucket about 0.4 percent wide. Nulls sort first."""
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BANDS_PER_MAGNITUDE)
    return F.ifnull(bucket, F.lit(-(2**62)))


def with_running_totals(
    df: DataFrame,
    group_col: str,
    order_col: str,
    running: Sequence[str],
    overall: Sequence[str] = (),
    bucketed: bool = True,
) -> DataFrame:
    """Add running totals per non-null `group_col`, by ascending numeric `order_col`, nulls first.

    Adds `NAME_so_far`, ties included, for each name in `running`, and `NAME_overall` for each in
    `overall`. Groups are split into narrow buckets of `order_col`, each summed separately and
    offset by the preceding buckets. Tied rows share a bucket, so aggregate them first. Disable
    `bucketed` only for small groups.
    """

    def window_sums(
        names: Sequence[str], suffix: str, window: WindowSpec
    ) -> dict[str, Column]:
        return {f"{name}_{suffix}": F.sum(name).over(window) for name in names}

    group_window = Window.partitionBy(group_col)
    group_totals = window_sums(overall, "overall", group_window)
    if not bucketed:
        return df.withColumns(
            window_sums(running, "so_far", group_window.orderBy(order_col))
            | group_totals
        )

    df = df.withColumn("_band", magnitude_bucket(F.col(order_col)))
    sum_cols = {*running, *overall}
    preceding_buckets = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = window_sums(running, "brought_forward", preceding_buckets)
    bucket_sums = window_sums(
        running, "in_band", Window.partitionBy(group_col, "_band").orderBy(order_col)
    )
    buckets = (
        df.groupBy(group_col, "_band")
        .agg(*(F.sum(name).alias(name) for name in sorted(sum_cols)))
        .select(group_col, "_band", *alias_columns(**offsets, **group_totals))
    )
    running_totals = {
        f"{name}_so_far": F.zeroifnull(f"{name}_brought_forward")
        + bucket_sums[f"{name}_in_band"]
        for name in running
    }
    return (
        df.join(buckets, [group_col, "_band"])
        .withColumns(running_totals)
        .drop("_band", *offsets)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    amount: Column,
    materialise_fn: Callable[[DataFrame], DataFrame] = materialise,
) -> DataFrame:
    """Add `total_before`, the sum of `amount` over the preceding rows of the same non-null group.

    Supports any sort order. Rows are range-partitioned into roughly equal parts and materialised.
    Each partition is summed separately and offset by the totals of the preceding partitions.
    """
    partitioned = materialise_fn(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding), F.lit(0))

    totals = partitioned.groupBy(group_col, "_range").agg(F.sum(amount).alias("total"))
    offset = sum_preceding(
        F.col("total"), Window.partitionBy(group_col).orderBy("_range")
    )
    local_sum = sum_preceding(
        amount, Window.partitionBy(group_col, "_range").orderBy(*order_by)
    )
    return (
        partitioned.join(
            totals.select(group_col, "_range", offset.alias("_offset")),
            [group_col, "_range"],
        )
        .withColumn("total_before", F.col("_offset") + local_sum)
        .drop("_range", "_offset")
    )


def compute_exact_medians(
    df: DataFrame,
    group_col: str,
    value_col: str,
    max_rows_to_sort: int = MAX_ROWS_TO_SORT,
) -> DataFrame:
    """Return the exact `median` of the finite, non-null double `value_col` per non-null group.

    Each scan builds a histogram and keeps the bin containing the median rank, until that bin has a
    single value. Only histograms are shuffled, and two or three scans usually suffice. The result
    is materialised, with a broadcast hint if it is small.
    """
    values = df.select(group_col, F.col(value_col).alias("_value"))
    brackets = materialise(_find_median_bins(values, group_col))
    while not brackets.filter("low < high").isEmpty():
        unconverged = broadcast_if_small(brackets).filter("low < high")
        narrowed = _narrow_brackets(values, group_col, unconverged, max_rows_to_sort)
        brackets = materialise(brackets.filter("low = high").unionByName(narrowed))
    return (
        broadcast_if_small(brackets)
        .groupBy(group_col)
        .agg(F.avg("low").alias("median"))
    )


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    """Compute each bin's `size`, `low`, `high` and count of values `below` it, per key."""
    cumulative_window = Window.partitionBy(*keys).orderBy("low")
    return (
        values.groupBy(*keys, bin_expr.alias("bar"))
        .agg(
            *alias_columns(size=row_count(), low=F.min("_value"), high=F.max("_value"))
        )
        .withColumn("below", F.sum("size").over(cumulative_window) - F.col("size"))
    )


def _select_bin_for_rank(histogram: DataFrame, group_col: str) -> DataFrame:
    """Select the bin containing the target `rank`, and make the rank relative to that bin."""
    return histogram.filter("rank > below AND rank <= below + size").selectExpr(
        group_col, "middle", "rank - below AS rank", "size", "low", "high"
    )


def _find_median_bins(values: DataFrame, group_col: str) -> DataFrame:
    """Return two bins per group, containing its lower and upper median respectively."""
    histogram = (
        _build_histogram(values, [group_col], magnitude_bucket(F.col("_value")))
        .withColumn("n", F.sum("size").over(Window.partitionBy(group_col)))
        .selectExpr(
            "*", "posexplode(array((n + 1) div 2, n div 2 + 1)) AS (middle, rank)"
        )
    )
    return _select_bin_for_rank(histogram, group_col)


def _narrow_brackets(
    values: DataFrame, group_col: str, brackets: DataFrame, max_rows_to_sort: int
) -> DataFrame:
    """Narrow each bracket to one of its bins, or to one value once it is small enough to sort."""
    bin_expr = F.when(F.col("size") <= max_rows_to_sort, F.col("_value")).otherwise(
        F.floor(F.expr("(_value - low) / (high - low)") * BINS_PER_BRACKET)
    )
    candidates = values.join(brackets, group_col).filter("_value BETWEEN low AND high")
    return _select_bin_for_rank(
        _build_histogram(candidates, [group_col, "middle", "rank"], bin_expr), group_col
    )
