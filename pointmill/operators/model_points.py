"""Build the 53-column model-point table.

The extract is scanned three times. The first scan reads a few columns to compute `PolicyFacts`, and
the second joins savings to each policy's protection facts. The third shuffles the components once,
in their narrow source schema, to join both; lookups and derived columns are added afterwards.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.functions.codes import is_protection_component
from pointmill.functions.products import new_business_flag
from pointmill.functions.reinsurance import reinsured_flag, reinsured_pc
from pointmill.operators import base_cover, commission, savings
from pointmill.operators.components import filter_model_point_components
from pointmill.operators.fields import fields
from pointmill.operators.lanes import JoinKeyStats, salted_join, row_salt
from pointmill.operators.lookups import Lookups, with_lookups
from pointmill.operators.policy_facts import PART_KEY, PolicyFacts
from pointmill.operators.skew import repeat_rows
from pointmill.schemas import MODEL_POINTS_SCHEMA
from pointmill.settings import STANDARD_BASIS, Basis

POINT_INPUTS = (
    *savings.MEASURE_INPUTS,
    "packcode",
    "partner",
    "sex",
    "sub_risk",
    "doi",
    "dob1",
    "term",
)

# Output columns that are constant for all unit-linked business.
CONSTANT_COLUMNS = {
    "annual_prem_xo_pc": 0,
    "init_pols_if": 1,
    "loan_int_pc": 0,
    "add_term_m": 0,
    "gtd_min_db": 0,
    "rpr_ridc": 0,
    "res_code": "N/A",
    "csv_code": "N/A",
    "policy_status": 0,
    "acc_clm": 0,
}

# Every component is replicated per commission pair, including savings merged into other rows.
COPY_COUNT_EXPR = (
    "coalesce(pairs, 1) * IF(savings IS NULL, 1, coalesce(policy_pairs, 1))"
)


def build_model_points(
    inforce: DataFrame,
    lookups: Lookups,
    valuation_year: int,
    basis: Basis = STANDARD_BASIS,
    facts: PolicyFacts | None = None,
) -> DataFrame:
    """Build model points from in-force components. The input must contain complete policies.

    A component produces one point for each combination of its lookup matches, its policy's
    commission pairs and, for protection, its policy's savings components, which first fan out in
    the same way. Clean data gives one point; `lookup_audits.find_join_fanout` finds the exceptions.
    `facts` can be reused across builds of the same components on different bases.
    """
    facts = facts or PolicyFacts(inforce)
    components = inforce.selectExpr(*POINT_INPUTS)
    savings_rows = with_lookups(
        savings.filter_savings_components(components), lookups
    ).select("polno", F.lit(True).alias("is_protection"), savings.savings_struct(basis))
    savings_key_stats = [
        JoinKeyStats(stats.key, 1, stats.right_rows) for stats in facts.part_loads
    ]
    facts_with_savings = salted_join(
        facts.by_part, savings_rows, PART_KEY, "left", savings_key_stats
    )
    point_components = filter_model_point_components(components).withColumn(
        "is_protection", is_protection_component(F.col("plan"))
    )
    joined = salted_join(
        point_components,
        facts_with_savings,
        PART_KEY,
        "left",
        facts.part_loads,
        F.expr(COPY_COUNT_EXPR),
    )
    component_columns = _component_columns(basis, valuation_year)
    enriched = with_lookups(joined, lookups).withColumns(component_columns)
    # Replicating here also splits the generated code into two methods small enough to JIT-compile.
    merged = savings.with_merged_measures(repeat_rows(enriched, "copies"), basis)
    return merged.withColumns(_point_columns(basis)).to(MODEL_POINTS_SCHEMA)


@cache
def _component_columns(basis: Basis, valuation_year: int) -> dict[str, Column]:
    """Return the columns derived from the component alone, before savings are merged into it."""
    derived = fields(basis)
    return {
        "product": F.col("plan"),
        "package_code": commission.package_code(),
        "filename": derived.filename,
        "channel_code": F.col("spcode"),
        "sex": derived.sex,
        "age_at_entry": derived.age_at_entry,
        "entry_year": derived.entry_year,
        "entry_month": derived.entry_month,
        "entry_day": derived.entry_day,
        "nb_ind": new_business_flag(F.col("doi"), valuation_year),
        "prem_freq": derived.prem_freq,
        "annual_prem_xh_pc": F.col("sub_risk"),
        "alloc_pc": derived.alloc_pc,
        "sa_basic": base_cover.sa_basic(basis),
    }


@cache
def _point_columns(basis: Basis) -> dict[str, Column]:
    """Return the columns derived from the component columns and the merged amounts."""
    product = F.col("product")
    sum_assured = F.col("sum_assured")
    return {
        **fields(basis).terms,
        "sa_basic": F.expr("sa_basic + init_sa_c"),
        "re_ind": reinsured_flag(product, sum_assured),
        "rpr_reass_pc": reinsured_pc(product, sum_assured),
        **{name: F.lit(value) for name, value in CONSTANT_COLUMNS.items()},
    }


def new_business(points: DataFrame) -> DataFrame:
    """Return the model points whose cover started in the valuation year."""
    return points.filter("nb_ind = 1")


def sort_by_model_name(points: DataFrame) -> DataFrame:
    """Sort by `filename`, with a salt as secondary key so a large model can span partitions."""
    salted = points.withColumn("_spread", row_salt(points))
    return salted.orderBy("filename", "_spread").drop("_spread")
