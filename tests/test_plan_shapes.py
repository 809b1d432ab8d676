"""Check physical plans for scalability problems that small test datasets would not reveal."""

import re

import pytest

from pointmill.catalog import JOBS, get_module_jobs
from pointmill.operators import checks, extracts
from pointmill.plans import stages
from pointmill.sources.book import Book
from tests.plans import get_query_plan, recorded_plans, count_table_scans

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython|InPandas"
)
JVM_HUGE_METHOD_LIMIT = 8000

REPORTS = [
    "model_points_unrounded",
    "fanout_audit",
    "lookup_misses",
    "control_totals",
    "policy_consistency_audit",
    "inforce_summary",
    "policy_movements",
    "retention_limit_solve",
    "allocation_level_sensitivity",
    "implied_fund_growth",
]


@pytest.mark.parametrize("name", [*get_module_jobs(stages), *REPORTS])
def test_plan_has_no_single_partition_cross_join_or_python_udf(spark, small_book, name):
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN, get_query_plan(JOBS[name](spark, small_book))
    )


@pytest.mark.parametrize(
    "name",
    ["component_recode", "lookup_enrichment", "premium_allocation", "policy_terms"],
)
def test_lookup_joins_do_not_shuffle(spark, small_book, name):
    assert "hashpartitioning" not in get_query_plan(JOBS[name](spark, small_book))


@pytest.mark.parametrize("name", ["fanout_audit", "lookup_misses"])
def test_aggregated_lookups_are_broadcast(spark, small_book, name):
    assert "SortMergeJoin" not in get_query_plan(JOBS[name](spark, small_book))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_book):
    plan = get_query_plan(JOBS["base_initial_sa"](spark, small_book))
    assert (
        "struct<polno:bigint,plan:string,ppstat:string,init_sa:decimal(18,2)>" in plan
    )
    assert "StringStartsWith(ppstat,I)" in plan
    plan = get_query_plan(JOBS["non_positive_premium"](spark, small_book))
    assert "EqualTo(val_month,201812), LessThanOrEqual(annual_prem,0.00)" in plan


def test_build_scans_extract_three_times_and_shuffles_it_once(spark, small_book):
    with recorded_plans(spark) as eager_plans:
        points_df = JOBS["model_points_unrounded"](spark, small_book)
    plan = get_query_plan(points_df)
    assert (
        sum(
            count_table_scans(eager_plan, "policy_components")
            for eager_plan in eager_plans
        )
        == 1
    )
    assert count_table_scans(plan, "policy_components") == 2
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        len(shuffle_inputs) <= 6
        and sum("dob1" in columns for columns in shuffle_inputs) == 1
    )


def test_reconciliation_computes_policy_facts_once(spark, small_book):
    with recorded_plans(spark) as plans:
        JOBS["model_point_reconciliation"](spark, small_book).collect()
    builds_plan, facts_plan = (
        plan for plan in plans if count_table_scans(plan, "policy_components")
    )
    assert "dob1" in builds_plan and "dob1" not in facts_plan


def test_summary_shuffles_policy_numbers_once_without_amounts(spark, small_book):
    plan = get_query_plan(JOBS["inforce_summary"](spark, small_book))
    polno_shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*polno.*)", plan)
    assert len(polno_shuffles) == 1 and "sum" not in polno_shuffles[0]


def test_top_n_applies_partial_limit_before_shuffle(spark, small_book):
    assert "row_number(), 20, Partial" in get_query_plan(
        JOBS["largest_risks"](spark, small_book)
    )


def test_wide_schema_codegen_stays_below_jvm_huge_method_limit(
    spark, sample_book, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    book = Book(spark, sample_book)
    for wide_df in (
        book.model_points(),
        *checks.split_valid_and_invalid(book.inforce),
        extracts.parse_distinct_lines(book.table("extract_lines")),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(wide_df, "codegen")
        )
        assert max(map(int, method_sizes)) < JVM_HUGE_METHOD_LIMIT
