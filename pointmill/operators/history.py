"""Track policy changes across month-end snapshots.

`history` holds the normalised components of several months with their `val_month`, and `months`
lists those months in order. Components are always aggregated to one row per policy and month
before windowing, so window partition size is bounded by the number of months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointmill.functions import codes
from pointmill.functions.columns import (
    first_matching_label,
    alias_columns,
    row_count,
    total,
    sum_or_zero,
)
from pointmill.functions.dates import months_before, year_of
from pointmill.operators.fields import fields
from pointmill.operators.months import month_index
from pointmill.settings import STANDARD_BASIS, Basis

# Fields of the base cover that should never change once a policy is issued.
STATIC_FIELDS = ("dob1", "doi", "sex")


def _is_inforce() -> Column:
    return F.col("ppstat") == codes.IN_FORCE


def aggregate_policy_months(
    history: DataFrame, months: Sequence[int], **aggregations: Column
) -> DataFrame:
    """Apply `aggregations` per policy and month, and add the month index as `place`."""
    return (
        history.groupBy("polno", "val_month")
        .agg(*alias_columns(**aggregations))
        .withColumn("place", month_index(months))
    )


def adjacent_month_value(column: str, offset: int) -> Column:
    """Return `column` from the next (1) or previous (-1) month, or null if the policy is absent."""
    policy_window = Window.partitionBy("polno").orderBy("place")
    is_adjacent = F.lead("place", offset).over(policy_window) == F.col("place") + offset
    return F.when(is_adjacent, F.lead(column, offset).over(policy_window))


def _get_inforce_states(history: DataFrame, months: Sequence[int]) -> DataFrame:
    is_inforce = _is_inforce()
    inforce_sa = sum_or_zero(F.when(is_inforce, F.col("cur_sa")))
    return aggregate_policy_months(
        history, months, inforce_count=F.count_if(is_inforce), cur_sa=inforce_sa
    )


def compute_movements(history: DataFrame, months: Sequence[int]) -> DataFrame:
    """Count policies and sum opening and closing cover by movement, for all but the first month."""
    was_inforce = F.col("count_before") > 0
    is_inforce = F.col("inforce_count") > 0
    current_movement = first_matching_label(
        {
            "continuing": is_inforce & was_inforce,
            "new": is_inforce & F.col("count_before").isNull(),
            "reinstated": is_inforce,
            "terminated": was_inforce,
        }
    )
    next_movement = first_matching_label(
        {"vanished": is_inforce & F.col("count_after").isNull()}
    )
    adjacent_values = {
        "count_before": adjacent_month_value("inforce_count", -1),
        "sa_before": adjacent_month_value("cur_sa", -1),
        "count_after": adjacent_month_value("inforce_count", 1),
    }
    # A policy missing from a snapshot has no row there, so its previous row emits that movement.
    stack_expr = """stack(2,
        place,     arrival,   sa_before, cur_sa,
        place + 1, departure, cur_sa,    NULL
    ) AS (place, movement, opening, closing)"""
    totals = alias_columns(
        policy_count=row_count(),
        opening_sa=sum_or_zero("opening"),
        closing_sa=sum_or_zero("closing"),
    )
    return (
        _get_inforce_states(history, months)
        .withColumns(adjacent_values)
        .withColumns({"arrival": current_movement, "departure": next_movement})
        .selectExpr(stack_expr)
        .filter(f"movement IS NOT NULL AND place BETWEEN 1 AND {len(months) - 1}")
        .groupBy(F.get(F.lit(list(months)), "place").alias("val_month"), "movement")
        .agg(*totals)
    )


def build_cover_spans(history: DataFrame, months: Sequence[int]) -> DataFrame:
    """Collapse each policy's consecutive months of unchanged cover into one row (SCD Type 2)."""
    state_columns = ["inforce_count", "cur_sa"]
    # Gaps and islands: month index minus row number is constant over consecutive months in a state.
    run_id = F.col("place") - F.row_number().over(
        Window.partitionBy("polno", *state_columns).orderBy("place")
    )
    return (
        _get_inforce_states(history, months)
        .withColumn("run", run_id)
        .groupBy("polno", *state_columns, "run")
        .agg(*alias_columns(from_month=F.min("val_month"), to_month=F.max("val_month")))
        .selectExpr(
            "polno",
            "from_month",
            "to_month",
            *state_columns,
            f"to_month = {months[-1]} AS is_current",
        )
    )


def compute_lapse_experience(history: DataFrame, months: Sequence[int]) -> DataFrame:
    """Compute monthly lapse and surrender rates by payment mode and calendar years since entry.

    A policy is exposed in every month in which it has life cover in force, excluding the final
    snapshot. It lapses if the next month lists it as lapsed or surrendered, with nothing in force.
    """
    is_inforce = _is_inforce()
    is_exposed = is_inforce & codes.is_life_cover(F.col("plan"))
    is_discontinued = F.col("ppstat").isin(codes.LAPSED, codes.SURRENDERED)
    states = aggregate_policy_months(
        history,
        months,
        is_exposed=F.count_if(is_exposed) > 0,
        mode=F.min(F.when(is_exposed, F.col("mode"))),
        entry_year=F.min(F.when(is_exposed, fields().entry_year)),
        has_lapsed=(F.count_if(is_inforce) == 0) & (F.count_if(is_discontinued) > 0),
    )
    return (
        states.withColumn("lapses", adjacent_month_value("has_lapsed", 1))
        .filter(f"is_exposed AND val_month != {months[-1]}")
        .groupBy("mode", F.expr("int(val_month div 100) - entry_year AS policy_years"))
        .agg(*alias_columns(exposed=row_count(), lapsed=F.count_if("lapses")))
        .withColumn("lapse_rate", F.expr("lapsed / exposed"))
    )


def find_static_field_changes(history: DataFrame) -> DataFrame:
    """Find changes in a base cover's birth date, start date or sex since its last non-null value.

    A field is treated as null in any month in which the policy's base rows have conflicting values.
    """
    consistent_values = {
        name: F.expr(f"IF(min({name}) = max({name}), string(min({name})), NULL)")
        for name in STATIC_FIELDS
    }
    field_window = Window.partitionBy("polno", "field_name").orderBy("val_month")
    lag_columns = {
        "prior_month": F.lag("val_month").over(field_window),
        "old_value": F.lag("new_value").over(field_window),
    }
    return (
        history.filter(codes.is_base(F.col("plan")))
        .groupBy("polno", "val_month")
        .agg(*alias_columns(**consistent_values))
        .unpivot(["polno", "val_month"], list(STATIC_FIELDS), "field_name", "new_value")
        .filter("new_value IS NOT NULL")
        .withColumns(lag_columns)
        .filter("old_value != new_value")
        .selectExpr(
            "polno", "val_month", "field_name", "prior_month", "old_value", "new_value"
        )
    )


def compute_premium_trend(
    inforce_by_month: DataFrame,
    mortgage_points: DataFrame,
    basis: Basis = STANDARD_BASIS,
) -> DataFrame:
    """Compute invalid premium counts, total premium and its change per portfolio and month."""
    unit_linked = inforce_by_month.select(
        F.lit("unit_linked").alias("portfolio"),
        "val_month",
        fields(basis).annual_prem.alias("annual_prem"),
    )
    mortgage = mortgage_points.selectExpr(
        "'mortgage' AS portfolio", "val_month", "annual_prem"
    )
    premium = F.col("annual_prem")
    aggregations = alias_columns(
        row_count=row_count(),
        non_positive_count=F.count_if(premium <= 0),
        null_count=F.count_if(premium.isNull()),
        annual_prem=total(premium),
    )
    previous_premium = F.lag(premium).over(
        Window.partitionBy("portfolio").orderBy("val_month")
    )
    return (
        unit_linked.unionByName(mortgage)
        .groupBy("portfolio", "val_month")
        .agg(*aggregations)
        .withColumn("prem_change", premium - previous_premium)
    )


def find_late_reported_policies(
    inforce: DataFrame, prior_extracts: DataFrame, month: int
) -> DataFrame:
    """Find policies that started before `month` but are missing from all prior extracts."""
    first_doi = F.col("first_doi")
    aggregations = alias_columns(
        first_doi=F.min(F.when(fields().has_real_entry_date, F.col("doi"))),
        component_count=row_count(),
    )
    delay_columns = alias_columns(
        months_late=months_before(first_doi, F.lit(month)),
        misses_new_business=year_of(first_doi) < month // 100,
    )
    # Unlike an anti join, an outer join guarantees both sides stay aggregated to a row per policy.
    return (
        inforce.groupBy("polno")
        .agg(*aggregations)
        .select("polno", first_doi, *delay_columns, "component_count")
        .filter("months_late >= 1")
        .join(
            prior_extracts.selectExpr("polno", "true AS is_known").distinct(),
            "polno",
            "left",
        )
        .filter("is_known IS NULL")
        .drop("is_known")
    )
