"""Test cross-job invariants that must hold for any input data."""

from collections import Counter

import pytest

from pointmill.operators.checks import find_rows_with_nulls
from pointmill.operators.savings import find_savings_without_protection
from pointmill.plans import quality, reporting
from pointmill.sources.book import Book
from tests.books import make_component, make_dataframe


@pytest.fixture(scope="module")
def book(spark, awkward_book):
    return Book(spark, awkward_book)


@pytest.fixture(scope="module")
def points(book):
    return book.model_points().collect()


def test_merged_amounts_equal_component_plus_savings(points):
    merged_columns = [
        name.removesuffix("_c") for name in points[0].asDict() if name.endswith("_c")
    ]
    assert len(merged_columns) == 7
    for point in points:
        for name in merged_columns:
            component_amount = point[f"{name}_a"]
            savings_amount = point[f"{name}_c"]
            assert point[name] == (
                None if component_amount is None else component_amount + savings_amount
            )
            assert savings_amount == 0 or point.product == "R7PD"


def test_points_exclude_savings_and_cede_only_when_reinsured(points):
    assert not {"R7SD", None} & {point.product for point in points}
    assert all(point.rpr_reass_pc == 0 for point in points if point.re_ind == 0)


def test_fanout_audit_matches_model_point_counts(spark, awkward_book, book, points):
    expected = Counter(
        row.polno for row in book.inforce.filter("plan != 'R7SD'").collect()
    )
    for policy in quality.fanout_audit(spark, awkward_book).collect():
        expected[policy.polno] = policy.point_count
    assert Counter(point.polno for point in points) == expected


def test_control_totals_reconcile_with_extract(spark, awkward_book, book):
    totals_df = quality.control_totals(spark, awkward_book)
    grand_totals = totals_df.selectExpr(
        "sum(row_count)", "sum(cur_sa)", "sum(ure_tt_uv)"
    ).first()
    assert (
        grand_totals
        == book.extract.selectExpr("count(*)", "sum(cur_sa)", "sum(ure_tt_uv)").first()
    )


def test_opening_sum_assured_equals_previous_month_closing(spark, awkward_book):
    by_month = reporting.policy_movements(spark, awkward_book).groupBy("val_month")
    _, opening, closing = zip(
        *sorted(by_month.sum("opening_sa", "closing_sa").collect())
    )
    assert len(opening) == 3 and opening[1:] == closing[:-1]


def test_valid_components_pass_quality_checks(spark):
    valid_df = make_dataframe(
        spark, [make_component(1, "R7PD"), make_component(1, "R7SD"), make_component(2)]
    )
    assert find_savings_without_protection(valid_df).isEmpty()
    assert find_rows_with_nulls(
        valid_df.select("polno", "plan", "partner", "branchcode")
    ).isEmpty()
