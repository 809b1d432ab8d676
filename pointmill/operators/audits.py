"""Audit the extract for missing values, invalid dates, duplicates and inconsistent policies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from pointmill.functions import codes
from pointmill.functions.columns import (
    first_matching_label,
    alias_columns,
    quoted,
    row_count,
    total,
)
from pointmill.functions.dates import date_verdict
from pointmill.operators.lanes import repartition_across_tasks
from pointmill.operators.ordering import MAX_ROWS_TO_SORT, compute_exact_medians
from pointmill.operators.skew import split_by_policy_size
from pointmill.schemas import PACKED_DATE_COLUMNS, TOTAL_MONEY, TOTAL_UNITS

# Fields that the merge and commission rules assume are constant across a policy's components.
POLICY_WIDE_FIELDS = ("packcode", "partner", "sex", "dob1", "mode")

CONTROL_AMOUNTS = {
    "init_sa": TOTAL_MONEY,
    "cur_sa": TOTAL_MONEY,
    "ure_tt_uv": TOTAL_UNITS,
}

OUTLIER_FACTOR = 10


def profile_nulls(df: DataFrame, by: str) -> DataFrame:
    """Count rows, nulls and blanks (zeros or empty strings) per group and column."""

    def count_missing(field: StructField) -> Column:
        name = quoted(field.name)
        if isinstance(field.dataType, StringType):
            is_blank = f"rtrim({name}) = ''"
        else:
            is_blank = (
                f"{name} = 0" if isinstance(field.dataType, NumericType) else "false"
            )
        return F.expr(
            f"struct(count(*) - count({name}) AS null_count, count_if({is_blank}) AS blank_count)"
        )

    counts_by_column = F.map_from_arrays(
        F.lit(df.columns), F.array(*map(count_missing, df.schema))
    )
    return (
        df.groupBy(by)
        .agg(*alias_columns(row_count=row_count(), by_column=counts_by_column))
        .select(by, "row_count", F.explode("by_column").alias("column_name", "counts"))
        .select(by, "column_name", "row_count", "counts.*")
    )


def profile_dates(
    df: DataFrame, columns: Sequence[str] = PACKED_DATE_COLUMNS
) -> DataFrame:
    """Return the row count, minimum and maximum per packed date column and validation result."""
    return (
        df.unpivot([], list(columns), "column_name", "packed")
        .groupBy("column_name", date_verdict(F.col("packed")).alias("verdict"))
        .agg(
            *alias_columns(
                row_count=row_count(), lowest=F.min("packed"), highest=F.max("packed")
            )
        )
    )


def find_duplicates(df: DataFrame) -> DataFrame:
    """Return one row per group of exact duplicates, with the row count in `copies`."""
    grouped = df.groupBy(*map(quoted, df.columns))
    return grouped.agg(row_count().alias("copies")).filter("copies > 1")


def find_riders_without_base(components: DataFrame) -> DataFrame:
    """Find policies with in-force components whose base is absent or not in force (see `cause`)."""
    is_inforce = F.col("ppstat") == codes.IN_FORCE
    is_base = codes.is_base(F.col("plan"))
    aggregates = alias_columns(
        component_count=F.count_if(is_inforce),
        cur_sa=total(F.when(is_inforce, F.col("cur_sa"))),
        cause=first_matching_label(
            {"base_not_in_force": F.bool_or(is_base)}, otherwise="base_absent"
        ),
        live_bases=F.count_if(is_inforce & is_base),
    )
    return (
        components.filter(is_inforce | is_base)
        .groupBy("polno")
        .agg(*aggregates)
        .filter("component_count > 0 AND live_bases = 0")
        .drop("live_bases")
    )


def find_inconsistent_policies(inforce: DataFrame) -> DataFrame:
    """Find policy-wide fields that have conflicting values within a policy.

    Reports the most frequent value and the number of rows that differ from it. Ties are broken by
    the smallest value in string order. The payment mode of top-ups is known to be unreliable and
    is not compared.
    """
    comparable = inforce.withColumns(
        {
            "dob1": F.col("dob1").cast("string"),
            "mode": F.when(codes.is_topup(F.col("plan")), None).otherwise(
                F.col("mode")
            ),
        }
    )
    value_counts = (
        _nullify_consistent_fields(comparable.select("polno", *POLICY_WIDE_FIELDS))
        .unpivot("polno", list(POLICY_WIDE_FIELDS), "field_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("polno", "field_name", "value")
        .agg(row_count().alias("n"))
    )
    return (
        value_counts.groupBy("polno", "field_name")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("min(struct(-n, value)).value AS commonest"),
            F.expr("sum(n) - max(n) AS deviating_rows"),
        )
        .filter("value_count > 1")
    )


def _nullify_consistent_fields(df: DataFrame) -> DataFrame:
    """Null out fields that are constant within a policy, to reduce the values left to count.

    Large policies pass through unchanged to avoid sending all their rows to a single task.
    """
    small_policies, large_policies = split_by_policy_size(df, MAX_ROWS_TO_SORT)
    window = Window.partitionBy("polno")
    conflicts = {
        name: F.when(F.min(name).over(window) != F.max(name).over(window), F.col(name))
        for name in POLICY_WIDE_FIELDS
    }
    # Repartition explicitly: these rows compress so well that Spark would sort in too few tasks.
    return (
        repartition_across_tasks(small_policies, ["polno"])
        .withColumns(conflicts)
        .unionByName(large_policies)
    )


def control_totals(components: DataFrame) -> DataFrame:
    """Compute row counts, policy counts and amounts by disposition, reconciling to the extract.

    The disposition of a savings component depends on the rest of its policy. Conditional
    aggregation by policy and row kind resolves it in one shuffle, without a join.
    """
    plan = F.col("plan")
    kind = first_matching_label(
        {
            "not_in_force": ~F.col("ppstat").eqNullSafe(codes.IN_FORCE),
            "no_plan": plan.isNull(),
            "savings": codes.is_savings_component(plan),
        },
        otherwise="valued",
    )

    def build_subtotal_sql(label: str) -> str:
        sums = (
            f"sum(IF(kind = '{label}', {name}, NULL)) AS {name}"
            for name in CONTROL_AMOUNTS
        )
        return f"struct('{label}' AS kind, count_if(kind = '{label}') AS n, {', '.join(sums)})"

    subtotals = ", ".join(
        map(build_subtotal_sql, ("not_in_force", "no_plan", "savings", "valued"))
    )
    has_protection = F.bool_or(
        (F.col("kind") == "valued") & codes.is_protection_component(plan)
    )
    disposition = F.when(F.col("kind") != "savings", F.col("kind")).otherwise(
        first_matching_label(
            {"savings_merged": F.col("has_protection")}, otherwise="savings_dropped"
        )
    )
    amounts = {
        name: total(name, data_type) for name, data_type in CONTROL_AMOUNTS.items()
    }
    return (
        components.withColumn("kind", kind)
        .groupBy("polno")
        .agg(
            *alias_columns(
                subtotals=F.expr(f"array({subtotals})"), has_protection=has_protection
            )
        )
        .selectExpr("inline(subtotals)", "has_protection")
        .filter("n > 0")
        .groupBy(disposition.alias("disposition"))
        .agg(*alias_columns(row_count=F.sum("n"), policy_count=row_count(), **amounts))
    )


def find_unit_price_outliers(
    inforce: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Find components with a unit price over `factor` times above or below the exact plan median."""
    unit_prices = inforce.filter(
        "plan IS NOT NULL AND ure_tt_unt > 0 AND ure_tt_uv > 0"
    ).selectExpr(
        "polno",
        "plan",
        "ure_tt_unt",
        "ure_tt_uv",
        "double(ure_tt_uv) / double(ure_tt_unt) AS unit_price",
    )
    price = F.col("unit_price")
    median = F.col("median")
    return (
        unit_prices.join(
            compute_exact_medians(unit_prices, "plan", "unit_price"), "plan"
        )
        .filter((price > median * factor) | (price < median / factor))
        .selectExpr(*unit_prices.columns, "median AS median_price")
    )
