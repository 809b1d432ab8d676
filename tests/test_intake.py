"""Test file ingestion, amendment upserts and snapshot archiving."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pointmill import RunSettings
from pointmill.operators.amendments import get_changed_amendments
from pointmill.operators.extracts import parse_lines
from pointmill.plans import intake, reporting, stages
from pointmill.schemas import AMENDMENTS_SCHEMA, COMPONENTS_SCHEMA, EXTRACT_LINES_SCHEMA
from tests.books import (
    make_amendment,
    make_component,
    append_table_file,
    make_dataframe,
    write_book,
)
from tests.compare import assert_meets_specification, assert_same_rows, sorted_rows
from tests.stops import SimulatedCrash, stop_at_commit


def make_data_line(line_no, file_name="a.txt", **fields):
    """Build a synthetic pipe-delimited extract line. Field values are not validated."""
    text = "|".join(
        str({"polno": 1, **fields}.get(name, "")) for name in COMPONENTS_SCHEMA.names
    )
    return {"file_name": file_name, "line_no": line_no, "line_text": text}


def test_fields_are_parsed_strictly(spark):
    valid_cases = [
        ("op", " -007.5 ", Decimal("-7.50")),
        ("op", "0009999999999999999.99", Decimal("9999999999999999.99")),
        ("op", "   ", None),
        ("ure_tt_uv", "0.12345", Decimal("0.12345")),
        ("term", "-2147483648", -(2**31)),
        ("branchcode", ' "süd  ', ' "SÜD'),
        ("branchcode", "  ", None),
    ]
    invalid_cases = [
        *(
            ("op", text)
            for text in ("1.234", "1.", ".5", "+1", "1e2", "-", "1" + "0" * 16)
        ),
        *(("term", text) for text in ("1.0", "2147483648", "1 2", "\t1")),
    ]
    cases = [case[:2] for case in valid_cases] + invalid_cases
    lines = [make_data_line(n, **{name: text}) for n, (name, text) in enumerate(cases)]
    parsed = (
        parse_lines(make_dataframe(spark, lines, EXTRACT_LINES_SCHEMA))
        .orderBy("line_no")
        .collect()
    )
    for row, (name, _, value) in zip(parsed, valid_cases):
        assert (row.outcome, row[name]) == ("loaded", value)
    assert [row.outcome for row in parsed[len(valid_cases) :]] == ["bad_number"] * len(
        invalid_cases
    )


def test_reloading_file_appends_only_missing_lines(spark, tmp_path):
    initial_lines = [make_data_line(1), make_data_line(2, op="bad")]
    book = write_book(tmp_path / "book", extract_lines=initial_lines)
    settings = RunSettings(output_dir=str(tmp_path / "output"))
    intake.extract_load(spark, book, settings)
    append_table_file(
        book,
        "extract_lines",
        [*initial_lines, make_data_line(3), make_data_line(1, "b.txt", polno="")],
    )
    for _ in range(2):
        report_df = intake.extract_load(spark, book, settings)
        assert_meets_specification(report_df, intake.extract_load, book)

    stored_df = spark.read.parquet(f"{settings.output_dir}/delivered_lines")
    loaded_df = stored_df.filter("outcome = 'loaded'")
    rejected_df = stored_df.filter("outcome != 'loaded'")
    assert sorted_rows(loaded_df.select("line_no", "line_text")) == [
        (1, None),
        (3, None),
    ]
    assert sorted_rows(rejected_df.select("outcome", "line_text")) == [
        ("bad_number", initial_lines[1]["line_text"]),
        ("no_polno", "|" * 26),
    ]


def test_interrupted_upsert_can_be_retried(spark, tmp_path):
    book = write_book(
        tmp_path / "book",
        policy_components=[
            make_component(1),
            make_component(2),
            make_component(3, "r1ld "),
        ],
        policy_amendments=[
            make_amendment(1, 5, make_component(1, "NEW")),
            make_amendment(2, 4, make_component(1, "OLD")),
        ],
    )
    settings = RunSettings(output_dir=str(tmp_path / "output"))
    initial_df = intake.amendment_upsert(spark, book, settings).select(
        "polno", "plan", "amend_no"
    )
    append_table_file(
        book, "policy_amendments", [make_amendment(3, 6, {"polno": 2}, "D")]
    )
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        intake.amendment_upsert(spark, book, settings)
    assert sorted_rows(initial_df) == [
        (1, "NEW", 5),
        (2, "R1LD", None),
        (3, "r1ld ", None),
    ]
    merged_df = intake.amendment_upsert(spark, book, settings).select(
        "polno", "plan", "amend_no"
    )
    assert sorted_rows(merged_df) == [(1, "NEW", 5), (3, "r1ld ", None)]


def test_change_detection_ignores_duplicate_and_stale_amendments(spark):
    def make_amendments_df(*keys):
        amendments = [
            make_amendment(row_id, amend_no, make_component(polno))
            for polno, amend_no, row_id in keys
        ]
        return make_dataframe(spark, amendments, AMENDMENTS_SCHEMA)

    existing = [(1, 10, 100), (2, 20, 200), (3, 30, 300), (4, 40, 400), (6, 60, 600)]
    duplicate, stale, extra_row, newer, new_policy = incoming = [
        (1, 10, 100),
        (2, 19, 201),
        (3, 30, 301),
        (4, 41, 401),
        (5, 50, 500),
    ]
    changes_df = get_changed_amendments(
        make_amendments_df(*incoming, duplicate, stale, newer),
        make_amendments_df(*existing),
    )
    assert_same_rows(
        changes_df, make_amendments_df(existing[2], extra_row, newer, new_policy)
    )


def test_jobs_can_read_published_month_from_archive(spark, awkward_book, tmp_path):
    archive_dir = str(tmp_path / "archive")
    with pytest.raises(FileNotFoundError):
        reporting.policy_movements(
            spark, awkward_book, RunSettings(archive_dir=archive_dir)
        )
    for _ in range(2):
        totals_df = intake.snapshot_publish(
            spark, awkward_book, RunSettings(archive_dir=archive_dir)
        )
        assert_meets_specification(totals_df, intake.snapshot_publish, awkward_book)
    assert len(list(tmp_path.glob("archive/*/val_month=201812"))) == 1

    assert_same_rows(
        stages.entry_ages(
            spark, awkward_book, RunSettings(month=201812, archive_dir=archive_dir)
        ),
        stages.entry_ages(spark, awkward_book, RunSettings(month=201812)),
    )
    movements_df = reporting.policy_movements(
        spark, awkward_book, RunSettings(archive_dir=archive_dir)
    )
    assert_meets_specification(movements_df, reporting.policy_movements, awkward_book)


def test_publish_rejects_extract_with_changed_column_type(spark, tmp_path):
    book = write_book(tmp_path / "book", policy_components=[make_component(1)])
    file = Path(book, "policy_components.parquet", "part-000.parquet")
    table = pq.read_table(file)
    pq.write_table(table.set_column(0, "polno", table["polno"].cast(pa.string())), file)
    with pytest.raises(ValueError, match="polno"):
        intake.snapshot_publish(spark, book)
