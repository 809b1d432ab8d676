"""A salted join that splits hot keys into buckets based on their expected output row count.

A key's salt buckets form a grid. Left rows are hashed along one dimension and right rows along
another, and each side is replicated along the other's dimension. If every joined row is then
repeated many times, the repeats are sliced along a third dimension. Key statistics only affect how
work is distributed: every row is joined, whether or not its key was detected as hot.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.session import get_shuffle_partitions

# Salt buckets are hash-partitioned, so each task needs several to balance the load.
SALT_BUCKETS_PER_TASK = 8
MIN_ROWS_PER_SALT_BUCKET = 128

# Slicing replicates a key's input. Keep that small relative to its output and manageable per task.
MIN_REPEATS_PER_SLICE = 16
MAX_SLICED_ROWS = 1_000_000


class JoinKeyStats(NamedTuple):
    """A join key's row count on each side, and the replication factor of each joined row.

    If `right_rows` is greater than 1, the key must exist on the right side.
    """

    key: tuple
    left_rows: int
    right_rows: int = 1
    repeats: float = 1

    @property
    def output_rows(self) -> float:
        """Expected number of output rows for the key."""
        return self.left_rows * self.right_rows * self.repeats


class SaltGrid(NamedTuple):
    """Dimensions of a key's grid of salt buckets."""

    left_lanes: int
    right_lanes: int
    slices: int


def collect_hot_keys(key_stats: DataFrame) -> list[JoinKeyStats]:
    """Collect all keys that may need salting from a DataFrame with the `JoinKeyStats` columns.

    The result is capped at the target bucket count. At that cap, the bucket size is the mean output
    of the returned keys. No remaining key exceeds that mean, so no hot key is missed.
    """
    output_rows = F.expr("double(left_rows) * right_rows * repeats")
    candidates = key_stats.filter(output_rows > MIN_ROWS_PER_SALT_BUCKET).orderBy(
        output_rows.desc()
    )
    top_keys = candidates.select(*JoinKeyStats._fields).take(
        SALT_BUCKETS_PER_TASK * get_shuffle_partitions(key_stats.sparkSession)
    )
    return [
        JoinKeyStats(tuple(key), *counts)
        for key, *counts in top_keys
        if None not in key
    ]


def plan_salt_grids(
    key_stats: Sequence[JoinKeyStats], tasks: int
) -> dict[tuple, SaltGrid]:
    """Plan a salt grid for each key that needs multiple buckets, shaped to limit replication."""
    rows_per_bucket = sum(stats.output_rows for stats in key_stats) / (
        SALT_BUCKETS_PER_TASK * tasks
    )
    grids = {}
    for stats in key_stats:
        num_buckets = math.ceil(
            stats.output_rows / max(rows_per_bucket, MIN_ROWS_PER_SALT_BUCKET)
        )
        if num_buckets > 1:
            max_slices = MAX_SLICED_ROWS // (stats.left_rows + stats.right_rows)
            slices = max(
                1,
                min(
                    num_buckets, int(stats.repeats) // MIN_REPEATS_PER_SLICE, max_slices
                ),
            )
            buckets_per_slice = math.ceil(num_buckets / slices)
            ideal_left_buckets = math.ceil(
                math.sqrt(buckets_per_slice * stats.left_rows / stats.right_rows)
            )
            left_buckets = min(ideal_left_buckets, buckets_per_slice, stats.left_rows)
            grids[stats.key] = SaltGrid(
                left_buckets,
                min(math.ceil(buckets_per_slice / left_buckets), stats.right_rows),
                slices,
            )
    return grids


def row_salt(df: DataFrame) -> Column:
    """Hash each row with its partition ID, so duplicates in different partitions salt differently.

    The salt is independent of row order, so a task retried after executor loss sends every row to
    the same shuffle partition as before.
    """
    return F.xxhash64(F.spark_partition_id(), df["*"])


def repartition_across_tasks(
    df: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Repartition explicitly before a fan-out, as Spark would size tasks by the smaller input."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *partition_columns)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    how: str,
    key_stats: Sequence[JoinKeyStats],
    repeats: Column | None = None,
) -> DataFrame:
    """Run a salted inner, left, left_semi or left_anti join, shuffling each unsalted row once.

    If `repeats` is given (a positive count for each joined row), a row may appear several times,
    with a `copies` column that sums to that count.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be spread over lanes")
    if how.startswith("left_") and any(stats.right_rows > 1 for stats in key_stats):
        raise ValueError(f"the right side of a {how} join cannot be spread over lanes")
    spark = left.sparkSession
    grids = plan_salt_grids(key_stats, get_shuffle_partitions(spark))
    if not grids:
        joined = left.join(right, join_keys, how)
        return joined if repeats is None else joined.withColumn("copies", repeats)

    columns = zip(*((*hot_key, *grid) for hot_key, grid in grids.items()))
    grid_lookup = F.broadcast(
        spark.createDataFrame(pa.table(list(columns), [*join_keys, *SaltGrid._fields]))
    )
    left = _with_salt(left, grid_lookup, join_keys, dealt="left", copied="right")
    right = _with_salt(
        right, grid_lookup, join_keys, dealt="right", copied="left"
    ).drop(*SaltGrid._fields)
    if any(
        stats.output_rows > stats.left_rows for stats in key_stats if stats.key in grids
    ):
        left = repartition_across_tasks(left, [*join_keys, "_lane"])
    joined = left.join(
        right.withColumn("_matched", F.lit(True)), [*join_keys, "_lane"], how
    )
    if how == "left":
        # Replicated left rows may land in salt buckets that received no right rows.
        joined = joined.filter("_matched OR right_lanes = 1")
    if repeats is not None:
        copies_per_slice = F.expr("(copies + _lane % slices) div slices")
        joined = joined.withColumn("copies", repeats).withColumn(
            "copies", copies_per_slice
        )
        joined = joined.filter("copies > 0")
    return joined.drop("_lane", "_matched", *SaltGrid._fields)


def _with_salt(
    df: DataFrame, grid_lookup: DataFrame, join_keys: list[str], dealt: str, copied: str
) -> DataFrame:
    """Add the grid and `_lane` salt: hash along the `dealt` dimension, replicate along the rest."""
    index_exprs = {
        dealt: f"pmod(_scatter, {dealt}_lanes)",
        copied: "(_copy div slices)",
    }
    salt_expr = f"({index_exprs['left']} * right_lanes + {index_exprs['right']}) * slices + _copy % slices"
    return (
        df.withColumn("_scatter", row_salt(df))
        .join(grid_lookup, join_keys, "left")
        .fillna(1, list(SaltGrid._fields))
        .selectExpr("*", f"explode(sequence(0, {copied}_lanes * slices - 1)) AS _copy")
        .selectExpr("* EXCEPT (_scatter, _copy)", f"{salt_expr} AS _lane")
    )
