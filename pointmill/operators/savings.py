"""Split bases: a policy's savings component is valued as part of its protection component."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.functions.codes import is_protection_component, is_savings_component
from pointmill.functions.columns import alias_columns, total
from pointmill.operators.components import filter_model_point_components
from pointmill.operators.fields import fields
from pointmill.operators.lanes import collect_hot_keys, salted_join
from pointmill.operators.skew import filter_by_policies
from pointmill.schemas import MODEL_POINTS_SCHEMA, TOTAL_UNITS, columns
from pointmill.settings import STANDARD_BASIS, Basis

# The extract columns needed to compute a component's measures.
MEASURE_INPUTS = (
    "polno",
    "plan",
    "mode",
    "op",
    "ehp",
    "eop",
    "init_sa",
    "cur_sa",
    "ure_tt_unt",
    "ure_tt_uv",
)


def filter_savings_components(inforce: DataFrame) -> DataFrame:
    """Return the savings components, which are merged into protection components."""
    return inforce.filter(is_savings_component(F.col("plan")))


def attach_savings(inforce: DataFrame, basis: Basis) -> DataFrame:
    """Return model point components with the measures to merge attached as a `savings` struct.

    A protection component appears once per savings component of its policy. The struct is null if
    there is none, and for all other components, which bypass the join.
    """
    is_protection = is_protection_component(F.col("plan"))
    is_savings = is_savings_component(F.col("plan"))
    stats_exprs = alias_columns(
        key=F.struct("polno"),
        left_rows=F.count_if(is_protection),
        right_rows=F.greatest(F.count_if(is_savings), F.lit(1)),
        repeats=F.lit(1),
    )
    hot_keys = collect_hot_keys(
        inforce.filter(is_protection | is_savings).groupBy("polno").agg(*stats_exprs)
    )
    savings = inforce.filter(is_savings).select("polno", savings_struct(basis))
    joined = salted_join(
        inforce.filter(is_protection), savings, ["polno"], "left", hot_keys
    )
    return (
        filter_model_point_components(inforce)
        .filter(~is_protection)
        .unionByName(joined, allowMissingColumns=True)
    )


@cache
def savings_struct(basis: Basis) -> Column:
    """Return a savings component's measures as a struct column named `savings`."""
    return F.struct(*alias_columns(**fields(basis).measures)).alias("savings")


def with_merged_measures(df: DataFrame, basis: Basis) -> DataFrame:
    """Add each measure's component value (`_a`), savings value (`_c`) and their sum.

    A null savings value counts as zero, but a null component value makes the sum null.
    """
    measures = fields(basis).measures
    component_cols = {f"{name}_a": measure for name, measure in measures.items()}
    savings_cols = {
        f"{name}_c": F.expr(f"coalesce(savings.{name}, 0)") for name in measures
    }
    sums = {name: F.expr(f"{name}_a + {name}_c") for name in measures}
    return df.withColumns(component_cols | savings_cols).withColumns(sums)


def merge_savings(inforce: DataFrame, basis: Basis = STANDARD_BASIS) -> DataFrame:
    """Run only the savings merge, returning policy, product and amounts with model point types."""
    attached = attach_savings(inforce.selectExpr(*MEASURE_INPUTS), basis)
    merged = with_merged_measures(attached, basis).withColumnRenamed("plan", "product")
    measure_cols = [
        name + suffix for name in fields(basis).measures for suffix in ("", "_a", "_c")
    ]
    output_cols = [
        "polno",
        "product",
        *(name for name in measure_cols if name in MODEL_POINTS_SCHEMA.names),
    ]
    return merged.to(
        columns(**{name: MODEL_POINTS_SCHEMA[name].dataType for name in output_cols})
    )


def get_split_base_status(inforce: DataFrame) -> DataFrame:
    """Return savings totals and an orphan flag for each policy with either part of a split base.

    Also supports streaming DataFrames.
    """
    plan = F.col("plan")
    is_protection = is_protection_component(plan)
    is_savings = is_savings_component(plan)
    aggs = alias_columns(
        savings_count=F.count_if(is_savings),
        ure_tt_uv=total(F.when(is_savings, F.col("ure_tt_uv")), TOTAL_UNITS),
        is_orphaned=~F.bool_or(is_protection),
    )
    return inforce.filter(is_protection | is_savings).groupBy("polno").agg(*aggs)


def find_savings_without_protection(inforce: DataFrame) -> DataFrame:
    """Return all components of policies whose savings are unvalued because they lack protection."""
    return filter_by_policies(
        inforce, get_split_base_status(inforce).filter("is_orphaned")
    )
