"""Reconciliation of two versions of a table that has no primary key.

Snapshots are compared by their totals per policy and plan, and model points one to one. Both sides
go through the same aggregations, which avoids a join and lets null keys match.
"""

from collections.abc import Collection, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pointmill.functions.columns import any_of, first_matching_label, alias_columns
from pointmill.operators.ordering import with_exclusive_prefix_sum
from pointmill.operators.skew import broadcast_if_small, repeat_rows
from pointmill.schemas import MODEL_POINTS_SCHEMA
from pointmill.workspace import materialise

MONEY_TOLERANCE = Decimal("1.00")

# Absolute tolerance per model point column. The remaining columns form the match key.
POINT_TOLERANCES = {
    **{
        field.name: MONEY_TOLERANCE
        for field in MODEL_POINTS_SCHEMA
        if isinstance(field.dataType, DecimalType)
    },
    "no_unit": Decimal("0.00001"),
    "rpr_reass_pc": Decimal("0.0001"),
    "re_ind": Decimal(0),
    "alloc_pc": Decimal(0),
}

# Columns whose tolerance applies per payment, so it is multiplied by the premium frequency.
ANNUAL_PREMIUMS = frozenset(
    name for name in POINT_TOLERANCES if name.startswith("annual_prem")
)

COMPARISON_TYPE = "DECIMAL(38, 6)"

# Match keys with at most this many points across both sides are paired using arrays in one row.
MAX_POINTS_IN_A_ROW = 64

# Points sharing a match key are paired in this order, then by all their values. Terms unaffected
# by the rounding setting come first, so that each point is paired with its true counterpart.
PAIRING_ORDER = (
    "no_unit",
    "val_units",
    "annual_prem_xh",
    "annual_prem_xo",
    "round(init_sa_a)",
    "round(init_sa_c)",
    "round(sum_assured_a)",
    "round(sum_assured_c)",
    "floor(try_divide(annual_prem_b_a, prem_freq))",
    "annual_prem_b_c",
)

# The match key columns reported with each difference.
POINT_LABELS = (
    "polno",
    "product",
    "package_code",
    "dist",
    "spcode",
    "filename",
    "entry_year",
    "entry_month",
    "entry_day",
    "age_at_entry",
    "sex",
)

_COUNT_COLUMNS = ("left_rows", "right_rows")
_COUNT_CHECK = (
    "(NULL AS column_name, NULL AS left_value, NULL AS right_value, NULL AS tolerance)"
)


def compute_totals_by_side(
    sides: Mapping[str, DataFrame], key_cols: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Compute the count `SIDE_rows` and sums `SIDE_AMOUNT` per key for each of two named sides."""
    left, right = (
        df.selectExpr(f"'{side}' AS _side", *key_cols, *amount_cols)
        for side, df in sides.items()
    )
    sum_inputs = {"rows": "1", **{name: name for name in amount_cols}}
    totals = [
        F.expr(f"sum(IF(_side = '{side}', {value}, NULL)) AS {side}_{name}")
        for name, value in sum_inputs.items()
        for side in sides
    ]
    return left.union(right).groupBy(*key_cols).agg(*totals)


def compare_snapshots(
    prior: DataFrame, current: DataFrame, tolerance: Decimal = MONEY_TOLERANCE
) -> DataFrame:
    """Return (policy, plan) keys found on one side only or differing in count, premium or cover."""
    key_cols = ["polno", "plan"]
    amount_cols = ["op", "cur_sa"]
    sides = {"prior": prior, "current": current}
    zero_filled = {name: F.zeroifnull(name) for name in amount_cols}
    totals = compute_totals_by_side(
        {side: df.withColumns(zero_filled) for side, df in sides.items()},
        key_cols,
        amount_cols,
    )
    exceeds_tolerance = (
        F.expr(f"abs(current_{name} - prior_{name}) > {tolerance}")
        for name in amount_cols
    )
    verdict = first_matching_label(
        {
            "only_prior": F.col("current_rows").isNull(),
            "only_current": F.col("prior_rows").isNull(),
            "changed": any_of(F.expr("prior_rows != current_rows"), *exceeds_tolerance),
        }
    )
    sum_cols = [f"{side}_{name}" for name in amount_cols for side in sides]
    return (
        totals.withColumn("verdict", verdict)
        .filter("verdict IS NOT NULL")
        .selectExpr(
            *key_cols,
            "verdict",
            "prior_rows",
            "current_rows",
            *(f"CAST({name} AS DECIMAL(38, 2)) AS {name}" for name in sum_cols),
        )
    )


def compare_model_points(
    left: DataFrame,
    right: DataFrame,
    tolerances: Mapping[str, Decimal] = POINT_TOLERANCES,
    per_payment: Collection[str] = ANNUAL_PREMIUMS,
) -> DataFrame:
    """Compare two model point tables and return one row per difference.

    The columns without a tolerance form the match key. If a key has more points on one side, the
    verdict is 'only_left', 'only_right' or 'count_differs'. Exact matches are removed, and the
    key's remaining points are paired one to one. A pair gets 'value_differs' for each column
    that differs by more than its tolerance or is null on one side only.

    Both tables are materialised once and most points are shuffled once. Only hot keys need the
    extra shuffles that distribute them across tasks.
    """
    key_cols = [name for name in left.columns if name not in tolerances]
    value_cols = list(tolerances)
    match_key = F.struct(*key_cols)
    combined = materialise(
        left.withColumn("is_left", F.lit(True)).unionByName(
            right.withColumn("is_left", F.lit(False))
        )
    ).withColumn("_key", F.xxhash64(*key_cols))
    key_counts = combined.groupBy("_key").count()
    hot_keys = materialise(
        key_counts.filter(F.col("count") > MAX_POINTS_IN_A_ROW).select("_key")
    )
    small_groups, large_groups = (
        combined.join(broadcast_if_small(hot_keys), "_key", how)
        for how in ("left_anti", "left_semi")
    )
    matched = _match_small_groups(small_groups, match_key, value_cols)
    if not hot_keys.isEmpty():
        matched = matched.unionByName(
            _match_large_groups(large_groups.drop("_key"), match_key, value_cols)
        )
    return _find_differences(matched, tolerances, per_payment)


def _match_small_groups(
    points: DataFrame, match_key: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's paired `left` and `right` values, plus its row counts if they differ."""
    sort_cols = (
        F.expr(term).alias(f"_order_{i}") for i, term in enumerate(PAIRING_ORDER)
    )
    # Repartition first to keep the sort columns and partially aggregated lists out of the shuffle.
    grouped = (
        points.repartition("_key")
        .select(
            "_key",
            "is_left",
            *alias_columns(identity=match_key, point=F.struct(*sort_cols, *value_cols)),
        )
        .groupBy("_key", "identity")
        .agg(
            F.expr("collect_list(point) FILTER (WHERE is_left) AS lefts"),
            F.expr("collect_list(point) FILTER (WHERE NOT is_left) AS rights"),
        )
    )

    def build_except_all_expr(source: str, other: str) -> str:
        duplicate_index = f"place - size(filter({source}, rival -> rival < point))"
        match_count = f"size(filter({other}, rival -> rival = point))"
        return f"filter(sort_array({source}), (point, place) -> {duplicate_index} >= {match_count})"

    def cast_values(side: str) -> Column:
        return F.struct(
            *(
                F.col(side)[name].cast(COMPARISON_TYPE).alias(name)
                for name in value_cols
            )
        )

    pairs = "slice(arrays_zip(lefts, rights), 1, least(size(lefts), size(rights)))"
    return (
        grouped.selectExpr(
            "identity",
            "bigint(size(lefts)) AS left_rows",
            "bigint(size(rights)) AS right_rows",
            f"{build_except_all_expr('lefts', 'rights')} AS lefts",
            f"{build_except_all_expr('rights', 'lefts')} AS rights",
        )
        .selectExpr(
            "* EXCEPT (lefts, rights)",
            f"inline(concat({pairs}, array_repeat(NULL, int(left_rows != right_rows))))",
        )
        .select(
            "identity",
            *(
                F.expr(f"IF(lefts IS NULL, {name}, 1) AS {name}")
                for name in _COUNT_COLUMNS
            ),
            *alias_columns(left=cast_values("lefts"), right=cast_values("rights")),
        )
    )


def _match_large_groups(
    points: DataFrame, match_key: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Return the same result as `_match_small_groups`, for groups of any size."""
    point_counts = points.groupBy(points.drop("is_left").columns).agg(
        F.expr("count_if(is_left) AS left_rows"),
        F.expr("count_if(NOT is_left) AS right_rows"),
    )
    side = F.struct(
        *alias_columns(identity=match_key, is_left=F.expr("left_rows > right_rows"))
    )
    indexed = with_exclusive_prefix_sum(
        point_counts.withColumns(
            {"side": side, "surplus": F.expr("abs(left_rows - right_rows)")}
        ),
        "side",
        [F.expr(term) for term in (*PAIRING_ORDER, *value_cols)],
        F.col("surplus"),
    )
    count_mismatches = (
        indexed.groupBy(F.col("side.identity").alias("identity"))
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .filter("left_rows != right_rows")
    )
    pairs = _pairs(indexed, value_cols).selectExpr(
        "identity", "1L AS left_rows", "1L AS right_rows", "left", "right"
    )
    return pairs.unionByName(count_mismatches, allowMissingColumns=True)


def _pairs(indexed: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Pair the values of each key's nth unmatched point on the `left` and on the `right`."""
    cast_cols = (F.col(name).cast(COMPARISON_TYPE).alias(name) for name in value_cols)
    values = F.struct(*cast_cols).alias("values")
    unmatched = indexed.filter("surplus > 0").select(
        "side.*", values, "total_before", "surplus"
    )
    return (
        repeat_rows(unmatched, "surplus", redistribute=True, numbered=True)
        .groupBy("identity", F.expr("total_before + surplus"))
        .agg(
            F.expr("first(values) FILTER (WHERE is_left) AS left"),
            F.expr("first(values) FILTER (WHERE NOT is_left) AS right"),
        )
        .filter("left IS NOT NULL AND right IS NOT NULL")
    )


def _find_differences(
    matched: DataFrame, tolerances: Mapping[str, Decimal], per_payment: Collection[str]
) -> DataFrame:
    def build_comparison_expr(name: str) -> str:
        multiplier = "coalesce(identity.prem_freq, 1)" if name in per_payment else "1"
        return (
            f"('{name}' AS column_name, left.{name} AS left_value, right.{name} AS right_value,"
            f" CAST({tolerances[name]:f} * {multiplier} AS {COMPARISON_TYPE}) AS tolerance)"
        )

    checks = [*map(build_comparison_expr, tolerances), _COUNT_CHECK]
    is_mismatch = (
        "nvl(abs(left_value - right_value) > tolerance, NOT left_value <=> right_value)"
    )
    verdict = first_matching_label(
        {
            "value_differs": F.col("column_name").isNotNull(),
            "only_left": F.col("right_rows") == 0,
            "only_right": F.col("left_rows") == 0,
        },
        otherwise="count_differs",
    )
    return (
        matched.selectExpr(
            *(f"identity.{name}" for name in POINT_LABELS),
            *_COUNT_COLUMNS,
            f"inline(array({', '.join(checks)}))",
        )
        .filter(f"IF(column_name IS NULL, left_rows != right_rows, {is_mismatch})")
        .drop("tolerance")
        .withColumn("verdict", verdict)
    )
