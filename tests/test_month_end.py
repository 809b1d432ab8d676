"""Test the outputs and rerun behaviour of the jobs that write model points."""

import csv
from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pointmill import AgeRule, Basis, RunSettings
from pointmill.catalog import JOBS
from pointmill.plans import intake, month_end
from pointmill.schemas import MODEL_POINTS_SCHEMA
from pointmill.sources.amended import AmendedModelPoints
from pointmill.sources.book import Book
from pointmill.sources.export import read_text
from pointmill.sources.folders import Folder
from pointmill.sources.tables import MonthlyTable
from pointmill.streaming.jobs import stream_model_points
from tests.books import make_component, append_table_file, write_book
from tests.compare import assert_meets_specification, assert_same_rows
from tests.stops import SimulatedCrash, stop_at_commit


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def settings(output):
    return RunSettings(output_dir=str(output))


@pytest.fixture
def split_policy_book(tmp_path):
    common = {
        "packcode": "R70",
        "mode": "M",
        "doi": 20190110,
        "dob1": 19800710,
        "sub_risk": 25,
    }
    protection = {
        "op": "1000.99",
        "ehp": "10.50",
        "init_sa": "500000.50",
        "cur_sa": "400000.49",
    }
    savings = {"op": 50_000, "eop": None, "init_sa": "100.25", "ure_tt_uv": "77.77777"}
    components = [
        make_component(1, "r7pd ", **common, **protection),
        make_component(1, "R7SD", **common, **savings),
        make_component(1, "HI01", **common),
    ]
    model = {
        "packcode": "R70",
        "product": "R7PD",
        "dist": 1,
        "pol_term": 99,
        "prm_term": 15,
    }
    names = {"prod_name": "U_OLD", "prod_name_repriced": "U_NEW", "pol_trm_age_ind": 1}
    return write_book(
        tmp_path / "book",
        policy_components=components,
        prior_components=[make_component(2, doi=20180301, val_month=201812)],
        distributors=[{"partner": "SC", "dist": 1}],
        channels=[{"dist": 1, "spcode": 10}],
        product_models=[model | names],
    )


def test_single_policy_matches_hand_calculated_values(spark, split_policy_book):
    points_df = month_end.model_points_inforce(spark, split_policy_book)
    assert points_df.schema == MODEL_POINTS_SCHEMA and len(points_df.columns) == 53
    rider, base = points_df.orderBy("product").collect()
    expected = {
        "product": "R7PD",
        "filename": "U_NEW",
        "channel_code": 10,
        "age_at_entry": 38,
        "pol_term_y": 61,
        "prem_paybl_y": 15,
        "annual_prem_b": 612_000,
        "annual_prem_xh": 126,
        "annual_prem_xh_pc": 25,
        # One savings premium field (eop) is null, so the savings total defaults to zero.
        "annual_prem_c": 0,
        "annual_prem": 12_126,
        "alloc_pc": 95,
        "sum_assured_a": 400_000,
        "sum_assured": 1_400_000,
        "sa_basic": 500_101,
        "val_units": Decimal("1077.77"),
        "no_unit": 200,
        "re_ind": 0,
        "nb_ind": 1,
    }
    assert {name: base[name] for name in expected} == expected
    assert (rider.sa_basic, rider.filename, rider.pol_term_y) == (
        Decimal("500100.75"),
        None,
        20,
    )


def test_basis_is_configurable(spark, split_policy_book, output):
    basis = Basis(rounding=False, alloc_level=12_000, age_rule=AgeRule.CORRECTED)
    settings = RunSettings(basis=basis, output_dir=str(output))
    month_end.month_end_run(spark, split_policy_book, settings)
    base = (
        spark.read.parquet(str(output / "inforce")).filter("product = 'R7PD'").first()
    )
    assert (base.annual_prem, base.alloc_pc, base.age_at_entry) == (
        Decimal("12137.88"),
        97,
        39,
    )


def test_month_is_configurable(spark, split_policy_book):
    points_df = month_end.model_points_unrounded(
        spark, split_policy_book, RunSettings(month=201812)
    )
    assert [(point.polno, point.nb_ind) for point in points_df.collect()] == [(2, 1)]
    with pytest.raises(ValueError, match="no extract for month 201811"):
        month_end.month_end_run(spark, split_policy_book, RunSettings(month=201811))
    with pytest.raises(ValueError, match="YYYYMM"):
        RunSettings(month=201813)


@pytest.mark.parametrize("dates", [[], [None], [date(2019, 1, 31), date(2019, 2, 28)]])
def test_run_requires_exactly_one_valuation_date(
    spark, tmp_path, output, settings, dates
):
    book = write_book(
        tmp_path / "book", valuation_date=[{"end_date_e": day} for day in dates]
    )
    with pytest.raises(ValueError, match="exactly one date"):
        month_end.month_end_run(spark, book, settings)
    assert not list(output.iterdir())


@pytest.mark.parametrize("name", JOBS)
def test_every_job_fails_on_missing_input_column(spark, split_policy_book, name):
    dropped_columns = {"mortgage_points": "sum_assured", "extract_lines": "line_text"}
    dropped_columns |= dict.fromkeys(
        ["policy_components", "prior_components", "policy_amendments"], "cur_sa"
    )
    for table, column in dropped_columns.items():
        file = Path(split_policy_book, f"{table}.parquet", "part-000.parquet")
        pq.write_table(pq.read_table(file).drop_columns(column), file)
    with pytest.raises(
        ValueError, match=f"lacks the columns ({'|'.join(dropped_columns.values())})"
    ):
        JOBS[name](spark, split_policy_book)


def test_reads_partition_column_from_directory_names(
    spark, split_policy_book, tmp_path
):
    snapshots_df = Book(spark, split_policy_book).snapshots
    snapshots_df.write.partitionBy("val_month").parquet(
        str(tmp_path / "prior_components.parquet")
    )
    assert_same_rows(Book(spark, str(tmp_path)).snapshots, snapshots_df)


def test_yyyymmdd_dates_accept_other_numeric_types(spark, split_policy_book):
    expected = Book(spark, split_policy_book).extract.toArrow()
    file = Path(split_policy_book, "policy_components.parquet", "part-000.parquet")
    table = pq.read_table(file)
    for name, dtype in {"doi": "double", "dob1": "int64"}.items():
        table = table.drop_columns(name).append_column(
            name.upper(), table[name].cast(dtype)
        )
    pq.write_table(table, file)
    assert_same_rows(Book(spark, split_policy_book).extract, expected)


@pytest.mark.parametrize(
    "job",
    [intake.amendment_upsert, month_end.model_points_refresh, stream_model_points],
)
def test_amendments_are_not_merged_into_an_earlier_month(
    spark, split_policy_book, output, job
):
    with pytest.raises(ValueError, match="does not belong to the month 201812"):
        job(spark, split_policy_book, RunSettings(month=201812, output_dir=str(output)))
    assert not output.exists()


def test_run_writes_exactly_three_tables_and_rejects_overwrite(
    spark, awkward_book, output, settings
):
    month_end.month_end_run(spark, awkward_book, settings)
    tables = sorted(output.iterdir())
    assert [table.name for table in tables] == ["exceptions", "inforce", "new_business"]
    exceptions_df, inforce_df, new_business_df = (
        spark.read.parquet(str(table)) for table in tables
    )
    assert_meets_specification(inforce_df, month_end.model_points_inforce, awkward_book)
    assert_meets_specification(
        exceptions_df, month_end.savings_without_protection, awkward_book
    )
    assert_same_rows(new_business_df, inforce_df.filter("entry_year = 2019"))

    for job in (
        month_end.month_end_run,
        month_end.model_points_inforce,
        month_end.model_points_new_business,
        month_end.savings_without_protection,
    ):
        with pytest.raises(FileExistsError):
            job(spark, awkward_book, settings)


def test_new_business_output_is_sorted_by_model(
    spark, sample_book, output, settings, as_on_a_cluster
):
    month_end.model_points_new_business(spark, sample_book, settings)
    parts = [
        pq.read_table(file) for file in sorted(output.glob("new_business/*.parquet"))
    ]
    assert len(parts) > 1 and all(
        part.column_names == MODEL_POINTS_SCHEMA.names for part in parts
    )
    model_names = [
        name or "" for part in parts for name in part["filename"].to_pylist()
    ]
    assert model_names == sorted(model_names)


def test_new_business_reuses_inforce_table_from_same_run(
    spark, split_policy_book, settings
):
    month_end.model_points_inforce(spark, split_policy_book, settings)
    append_table_file(
        split_policy_book, "policy_components", [make_component(3, doi=20190201)]
    )
    with pytest.raises(ValueError, match="started as 201902"):
        month_end.model_points_new_business(
            spark, split_policy_book, replace(settings, month=201812)
        )
    points_df = month_end.model_points_new_business(spark, split_policy_book, settings)
    assert [point.polno for point in points_df.collect()] == [1, 1]


def test_export_round_trips_model_points(spark, awkward_book, output, settings):
    manifest = month_end.model_point_export(spark, awkward_book, settings).collect()
    exported_df = read_text(
        Folder(spark, output / "export" / "points"), MODEL_POINTS_SCHEMA
    )
    assert_meets_specification(
        exported_df, month_end.model_points_inforce, awkward_book
    )

    counts_by_partition: dict[Path, Counter] = {}
    for file in output.glob("export/points/*/*/*.csv"):
        reader = csv.DictReader(file.read_text("utf-8").splitlines())
        counts_by_partition.setdefault(file.parent, Counter()).update(
            row["filename"] for row in reader
        )
        assert reader.fieldnames == MODEL_POINTS_SCHEMA.names
    no_model_counts = counts_by_partition.pop(
        output / "export/points/status=set_aside/model=none"
    )
    assert all(len(model_counts) == 1 for model_counts in counts_by_partition.values())
    written_counts = {
        None: no_model_counts[""],
        **sum(counts_by_partition.values(), Counter()),
    }
    assert written_counts == {row.filename: row.point_count for row in manifest}
    assert len(written_counts) == len(counts_by_partition) + 1


def test_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_book, output, settings
):
    store = AmendedModelPoints(Book(spark, awkward_book), Folder(spark, output))
    for _ in range(2):
        counts_df = month_end.model_points_refresh(spark, awkward_book, settings)
        assert_meets_specification(
            counts_df, month_end.model_points_refresh, awkward_book
        )
        assert_meets_specification(
            store.inforce.read(), stream_model_points, awkward_book
        )

    assert store.inforce.commits() == store.inforce.base.commits() == [1]
    patches_df = spark.read.parquet(store.inforce.folder.path)
    assert_same_rows(patches_df.select("polno").distinct(), counts_df.select("polno"))


def test_backfill_resumes_after_crash(spark, small_book, output, settings):
    table = MonthlyTable(Folder(spark, output / "points_by_month"), MODEL_POINTS_SCHEMA)
    with stop_at_commit(2), pytest.raises(SimulatedCrash):
        month_end.month_backfill_restart(spark, small_book, settings)
    assert list(output.glob("points_by_month/*/val_month=201901/*.parquet"))
    assert {point.val_month for point in table.read().collect()} == {201812}

    for _ in range(2):
        counts_df = month_end.month_backfill_restart(spark, small_book, settings)
        assert_meets_specification(
            counts_df, month_end.month_backfill_restart, small_book
        )
        assert table.commits() == [1, 3]

    with pytest.raises(ValueError, match="started as rounded"):
        unrounded_settings = replace(settings, basis=Basis(rounding=False))
        month_end.month_backfill_restart(spark, small_book, unrounded_settings)
