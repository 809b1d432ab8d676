"""Skew-aware joins and row expansion for data dominated by very large policies.

An employer's master policy keeps all its members under one policy number, so a plain join on
that key would send them to a single task. Large policies are salted to spread them across tasks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.operators.lanes import (
    JoinKeyStats,
    collect_hot_keys,
    salted_join,
    repartition_across_tasks,
)

# Estimated number of rows by policy number, for large policies only.
PolicySizes = Mapping[int, int]

SAMPLE_FRACTION = 0.01
MIN_SAMPLE_HITS = 5

# Limit on the policy numbers listed in an IN filter. Longer lists use a fallback.
MAX_NAMED_POLICIES = 1000

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_BROADCAST_POLICIES = 2_000_000
COPIES_PER_BLOCK = 65_536


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the underlying files are small; otherwise let the join shuffle."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if size_bytes <= max_bytes else df


def estimate_large_policy_sizes(rows: DataFrame) -> PolicySizes:
    """Estimate row counts for policies that may need salting. Runs one column-pruned scan."""
    sample_counts = rows.sample(SAMPLE_FRACTION, seed=0).groupBy("polno").count()
    key_stats = sample_counts.filter(F.col("count") >= MIN_SAMPLE_HITS).selectExpr(
        "struct(polno) AS key",
        f"bigint(count / {SAMPLE_FRACTION}) AS left_rows",
        "1 AS right_rows",
        "1 AS repeats",
    )
    return {stats.key[0]: stats.left_rows for stats in collect_hot_keys(key_stats)}


def may_exceed(sizes: PolicySizes, max_rows: int) -> Column | None:
    """Return a predicate for policies that may exceed `max_rows`, or None if there are none."""
    large_policies = [polno for polno, size in sizes.items() if size > max_rows]
    if len(large_policies) >= MAX_NAMED_POLICIES:
        return F.lit(True)
    return F.col("polno").isin(large_policies) if large_policies else None


def split_by_policy_size(rows: DataFrame, max_rows: int) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into regular and large policies, keeping each policy's rows together.

    Policies that may exceed `max_rows` count as large, as do smaller outliers if they are few
    enough for an IN filter. Rows with a null policy number also stay together.
    """
    sizes = estimate_large_policy_sizes(rows)
    outlier_threshold = sum(sizes.values()) // MAX_NAMED_POLICIES
    is_large = may_exceed(sizes, min(max_rows, outlier_threshold))
    if is_large is None:
        return rows, rows.limit(0)
    return rows.filter(~is_large.eqNullSafe(True)), rows.filter(is_large)


def skew_join(
    rows: DataFrame, facts: DataFrame, how: str, sizes: PolicySizes | None = None
) -> DataFrame:
    """Join `rows` to a table with few rows per policy, salting the large policies in `rows`.

    `how` is inner, left, left_semi or left_anti. If `sizes` is omitted, it is estimated eagerly.
    """
    sizes = estimate_large_policy_sizes(rows) if sizes is None else sizes
    hot_keys = [JoinKeyStats((polno,), size) for polno, size in sizes.items()]
    return salted_join(rows, facts, ["polno"], how, hot_keys)


def broadcast_or_skew_join(
    rows: DataFrame,
    facts: DataFrame,
    how: str,
    max_broadcast: int = MAX_BROADCAST_POLICIES,
) -> DataFrame:
    """Broadcast `facts` if it is small, to avoid shuffling `rows`; otherwise use `skew_join`.

    Counts `facts` first. Meant for narrow tables that usually cover few policies, e.g. exceptions.
    """
    if facts.count() <= max_broadcast:
        return rows.join(F.broadcast(facts), "polno", how)
    return skew_join(rows, facts, how)


def filter_by_policies(rows: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the rows whose policy appears in `policies`, with `polno` as the first column."""
    return broadcast_or_skew_join(
        rows, policies.select("polno").distinct(), "left_semi"
    )


def repeat_rows(
    rows: DataFrame, copies: str, redistribute: bool = False, numbered: bool = False
) -> DataFrame:
    """Repeat each row by the count in the `copies` column, which must be at least 1.

    That column is dropped or, if `numbered`, replaced with a zero-based copy index. Rows are
    exploded in blocks to bound memory use. Set `redistribute` to repartition the blocks first
    when a single row may produce much of the output.
    """
    last_block = f"({copies} - 1) div {COPIES_PER_BLOCK}"
    block_size = f"least({copies} - _block * {COPIES_PER_BLOCK}, {COPIES_PER_BLOCK})"
    blocks = rows.withColumn("_block", F.expr(f"explode(sequence(0, {last_block}))"))
    if redistribute:
        blocks = repartition_across_tasks(blocks, blocks.columns)
    repeated = blocks.withColumn(
        "_copy", F.expr(f"explode(sequence(0, int({block_size}) - 1))")
    )
    copy_index = F.expr(f"_block * {COPIES_PER_BLOCK} + _copy")
    result = (
        repeated.withColumn(copies, copy_index) if numbered else repeated.drop(copies)
    )
    return result.drop("_block", "_copy")
