"""Test data quality jobs and model point reconciliation."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pointmill import RunSettings
from pointmill.catalog import load_reference_sql
from pointmill.operators.reconcile import (
    ANNUAL_PREMIUMS,
    POINT_TOLERANCES,
    compare_model_points,
)
from pointmill.plans import month_end, quality, stages
from pointmill.schemas import MODEL_POINTS_SCHEMA, PRODUCT_MODELS_SCHEMA
from pointmill.sources.book import Book
from tests.books import make_component, make_dataframe, write_book
from tests.compare import assert_same_rows, run_sql, sorted_rows
from tests.plans import measure_shuffle_bytes


def test_null_precheck_includes_new_model_lookup_column(spark, tmp_path):
    model = dict(
        zip(PRODUCT_MODELS_SCHEMA.names, ["RU5", "R1LD", 1, "U_A", "U_B", 99, 1, 60, 1])
    )
    book = write_book(
        tmp_path / "book",
        policy_components=[make_component(1), make_component(2, "HI01", branchcode="")],
        distributors=[{"partner": "SC", "dist": 1}],
        channels=[{"dist": 1, "spcode": 10}],
        product_models=[model, model | {"product": "HI01"}],
    )
    settings = RunSettings(output_dir=str(tmp_path / "output"))
    assert quality.null_precheck(spark, book, settings).isEmpty()

    file = Path(book, "product_models.parquet", "part-000.parquet")
    pq.write_table(
        pq.read_table(file).append_column("fund.code", pa.array([None, "F1"])), file
    )
    (finding,) = quality.null_precheck(spark, book, settings).collect()
    assert (finding.polno, finding["fund.code"]) == (1, None)


def test_union_of_clean_and_quarantined_rows_equals_inforce(
    spark, awkward_book, tmp_path
):
    quality.component_quarantine(
        spark, awkward_book, RunSettings(output_dir=str(tmp_path))
    )
    clean_df = spark.read.parquet(str(tmp_path / "clean_components"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_components"))
    assert not clean_df.isEmpty() and not quarantined_df.isEmpty()
    inforce_df = stages.inforce_components(spark, awkward_book)
    assert_same_rows(clean_df.union(quarantined_df.drop("reasons")), inforce_df)


def test_null_profile_includes_new_extract_column(spark, tmp_path):
    book = write_book(
        tmp_path, policy_components=[make_component(1), make_component(2)]
    )
    file = Path(book, "policy_components.parquet", "part-000.parquet")
    pq.write_table(
        pq.read_table(file).append_column("Agent", pa.array([None, " "])), file
    )
    profile_df = quality.column_null_profile(spark, book)
    assert profile_df.count() == 28
    assert sorted_rows(profile_df.filter("column_name = 'agent'")) == [
        ("SC", "agent", 2, 1, 1)
    ]


def test_duplicate_lookup_keys_are_reported_even_without_matching_policies(
    spark, tmp_path
):
    model = {"packcode": "RU5", "product": "R1LD", "dist": 1}
    book = write_book(
        tmp_path,
        policy_components=[
            make_component(1),
            make_component(1),
            make_component(2),
            make_component(3, "HI01"),
        ],
        distributors=[
            {"partner": name, "dist": 1} for name in ("SC", "xx", "XX ", None, None)
        ],
        channels=[{"dist": dist, "spcode": 10} for dist in (1, 7, 7, 7)],
        product_models=[model, model, *[model | {"product": "S1LD"}] * 2],
    )
    assert sorted_rows(quality.repeated_lookup_keys(spark, book)) == [
        ("channels", None, None, None, 7, 3, 0, 0),
        ("distributors", "XX", None, None, None, 2, 0, 0),
        ("product_models", None, "RU5", "R1LD", 1, 2, 3, 2),
        ("product_models", None, "RU5", "S1LD", 1, 2, 0, 0),
    ]


def test_all_duplicate_model_keys_are_reported_for_small_book(spark, small_book):
    duplicate_keys_df = quality.repeated_lookup_keys(spark, small_book)
    assert duplicate_keys_df.filter("lookup_name = 'product_models'").count() == 13


@pytest.fixture
def points(spark):
    return lambda *rows: make_dataframe(
        spark, [{"polno": n, **values} for n, values in rows], MODEL_POINTS_SCHEMA
    )


def test_model_point_differences_are_reported_by_type(points):
    left_df = points(
        (1, {"annual_prem": "1000.10", "sum_assured": 5}),
        (2, {"annual_prem": 100, "alloc_pc": 95}),
        (3, {"filename": "U_A"}),
        *[(4, {})] * 2,
        (5, {"init_sa": 0}),
        *[(6, {"annual_prem": 100})] * 3,
    )
    right_df = points(
        (1, {"annual_prem": "1001.10", "sum_assured": 5}),
        (2, {"annual_prem": "101.01", "alloc_pc": 97}),
        (3, {"filename": "U_B"}),
        (4, {}),
        (5, {}),
        *[(6, {"annual_prem": 101})] * 3,
    )
    diff_df = compare_model_points(left_df, right_df)
    assert sorted_rows(
        diff_df.select("polno", "verdict", "column_name", "right_value")
    ) == [
        (2, "value_differs", "alloc_pc", 97),
        (2, "value_differs", "annual_prem", Decimal("101.01")),
        (3, "only_left", None, None),
        (3, "only_right", None, None),
        (4, "count_differs", None, None),
        (5, "value_differs", "init_sa", None),
    ]
    assert compare_model_points(left_df, left_df).isEmpty()


@pytest.mark.parametrize(
    ("left", "right", "differences"),
    [
        ([100, 900], [500, 500], [(100, 500), (900, 500)]),
        ([1000, None], [500, 500], [(1000, 500), (None, 500)]),
        ([100, 500, 900], [900, 700, 500], [(100, 700)]),
        ([100] * 3_000, [100] * 2_998 + [102] * 2, [(100, 102)] * 2),
        (range(0, 9_000, 3), [*range(1, 8_997, 3), 9_999], [(8_997, 9_999)]),
        ([10**17], [10**17 + 2], [(10**17, 10**17 + 2)]),
    ],
    ids=[
        "offsetting",
        "null",
        "equal points cancel",
        "copies",
        "many ranges",
        "beyond doubles",
    ],
)
def test_points_with_same_key_are_compared_one_to_one(
    points, as_on_a_cluster, left, right, differences
):
    input_dfs = (
        points(*((1, {"annual_prem": prem}) for prem in premiums))
        for premiums in (left, right)
    )
    diff_df = compare_model_points(*input_dfs)
    assert sorted_rows(diff_df.select("left_value", "right_value")) == differences


def test_small_key_groups_are_shuffled_once(spark, points, as_on_a_cluster):
    left_df, right_df = (
        points(*((n, {"annual_prem": 7 * n + offset}) for n in range(3_000)))
        for offset in (0, 1)
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, left_df.union(right_df).repartition("polno").collect
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: compare_model_points(left_df, right_df).collect()
        )
        < 2 * baseline_bytes
    )


def test_differences_do_not_depend_on_large_group_threshold(points, monkeypatch):
    rng = random.Random(1)

    def make_random_point():
        values = {
            name: rng.choice([None, 0, 5]) for name in ("annual_prem", "val_units")
        }
        return rng.randrange(60), values | {
            "filename": rng.choice([None, *["U_A"] * 4])
        }

    left_df, right_df = (
        points(*(make_random_point() for _ in range(300))) for _ in range(2)
    )
    baseline_diffs = Counter(compare_model_points(left_df, right_df).collect())
    assert len({diff.verdict for diff in baseline_diffs}) == 4
    monkeypatch.setattr("pointmill.operators.reconcile.MAX_POINTS_IN_A_ROW", 2)
    assert Counter(compare_model_points(left_df, right_df).collect()) == baseline_diffs


def test_rounding_reconciliation_matches_row_by_row_reference(spark, sample_book):
    unaffected_columns = ["no_unit", "val_units", "annual_prem_xh", "annual_prem_xo"]
    key_columns = [
        name for name in MODEL_POINTS_SCHEMA.names if name not in POINT_TOLERANCES
    ] + unaffected_columns

    def group_reference_points(job):
        groups = defaultdict(list)
        for point in run_sql(load_reference_sql(job), sample_book).to_pylist():
            groups[tuple(point[name] for name in key_columns)].append(point)
        return groups

    def compute_abs_diffs(rounded, unrounded):
        return {
            name: Decimal(abs((rounded[name] or 0) - (unrounded[name] or 0)))
            for name in POINT_TOLERANCES
        }

    unrounded_by_key = group_reference_points(month_end.model_points_unrounded)
    expected = []
    for key, rounded_points in group_reference_points(
        month_end.model_points_inforce
    ).items():
        for rounded in rounded_points:
            unrounded = min(
                unrounded_by_key[key],
                key=lambda point: sum(compute_abs_diffs(rounded, point).values()),
            )
            for name, diff in compute_abs_diffs(rounded, unrounded).items():
                payments = (rounded["prem_freq"] or 1) if name in ANNUAL_PREMIUMS else 1
                if diff > POINT_TOLERANCES[name] * payments:
                    expected.append(
                        (
                            rounded["polno"],
                            name,
                            float(rounded[name]),
                            float(unrounded[name]),
                        )
                    )

    diff_df = quality.model_point_reconciliation(spark, sample_book)
    actual_df = diff_df.selectExpr(
        "polno", "column_name", "double(left_value)", "double(right_value)"
    )
    assert expected
    assert sorted_rows(actual_df) == [
        pytest.approx(row, abs=1e-6) for row in sorted(expected)
    ]


def test_difference_is_not_masked_by_other_points_with_same_key(spark, large_book):
    book = Book(spark, large_book)
    input_dfs = (
        book.model_points(rounding=rounding).filter("polno = 7000104881")
        for rounding in (True, False)
    )
    diff_df = compare_model_points(*input_dfs, per_payment=())
    actual = sorted_rows(
        diff_df.select("product", "column_name", "left_value", "right_value")
    )
    assert ("R7PD", "annual_prem", 48_748, 48_750) in actual
