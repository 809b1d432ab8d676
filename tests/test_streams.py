"""Test that final streaming results are independent of row order, batching and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pointmill import RunSettings
from pointmill.schemas import AMENDMENTS_SCHEMA, MODEL_POINTS_SCHEMA
from pointmill.session import STREAM_SETTINGS, get_unset_settings
from pointmill.sources.amended import AmendmentLedger
from pointmill.sources.book import Book
from pointmill.sources.folders import Folder
from pointmill.sources.tables import PolicyTable
from pointmill.streaming import jobs, monitors
from tests.books import (
    make_amendment,
    generate_edge_case_tables,
    make_component,
    append_table_file,
    make_dataframe,
    write_book,
)
from tests.compare import assert_meets_specification, assert_same_rows, sorted_rows
from tests.plans import get_query_plan, count_table_scans
from tests.stops import stop_at_commit

SOURCE_TABLE_BY_JOB = {
    jobs.stream_null_precheck: "policy_components",
    jobs.stream_premium_check: "mortgage_points",
    jobs.stream_new_business: "policy_components",
    jobs.stream_daily_amendments: "policy_amendments",
    jobs.stream_rider_policies: "policy_components",
    jobs.stream_savings_orphans: "policy_components",
    jobs.stream_amendment_upsert: "policy_amendments",
}


@pytest.fixture
def settings(tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    return RunSettings(output_dir=str(tmp_path / "output"), files_per_batch=1)


def write_initial_feed(data_dir, source_table):
    """Write a dataset with a shuffled third of the feed; return its path and the other thirds."""
    tables = generate_edge_case_tables(seed=4)
    rows = random.Random(5).sample(tables[source_table], len(tables[source_table]))
    return write_book(data_dir, **tables | {source_table: rows[::3]}), [
        rows[1::3],
        rows[2::3],
    ]


def test_model_points_recover_from_crash_between_table_commits(
    spark, tmp_path, settings
):
    data_dir, (second_batch, third_batch) = write_initial_feed(
        tmp_path / "book", "policy_amendments"
    )
    jobs.stream_model_points(spark, data_dir, settings)
    append_table_file(data_dir, "policy_amendments", second_batch + third_batch)
    for commit_number, table in [
        (2, "new_business/patches"),
        (3, "amendments/patches"),
    ]:
        with stop_at_commit(commit_number), pytest.raises(
            StreamingQueryException, match=table
        ):
            jobs.stream_model_points(spark, data_dir, settings)

    points_df = jobs.stream_model_points(spark, data_dir, settings)
    assert_meets_specification(points_df, jobs.stream_model_points, data_dir)
    new_business_dir = (
        Folder(spark, settings.output_dir) / "amended_points_201902" / "new_business"
    )
    assert_same_rows(
        PolicyTable(new_business_dir, MODEL_POINTS_SCHEMA).read(),
        points_df.filter("entry_year = 2019"),
    )


def test_missing_source_table_raises_error(spark, tmp_path, settings):
    with pytest.raises(FileNotFoundError, match="mortgage_points"):
        jobs.stream_premium_check(spark, str(tmp_path), settings)


def test_stream_rejects_historical_month(spark, small_book):
    with pytest.raises(ValueError, match="current feed"):
        jobs.stream_new_business(spark, small_book, RunSettings(month=201812))


def test_state_store_defaults_to_rocksdb(spark, awkward_book, settings):
    jobs.stream_daily_amendments(spark, awkward_book, settings)
    suffixes = {
        file.suffix
        for file in Path(settings.output_dir).glob("*/checkpoint/state/**/*")
    }
    assert ".changelog" in suffixes and ".delta" not in suffixes
    assert get_unset_settings(spark, STREAM_SETTINGS) == STREAM_SETTINGS


def test_daily_monitor_stores_each_distinct_row_in_state_once(
    spark, tmp_path, settings
):
    rows = [
        make_amendment(row_id, row_id // 100, make_component(row_id // 100))
        for row_id in range(500)
    ]
    stream_df = Book(spark, write_book(tmp_path, policy_amendments=rows * 2)).stream(
        "policy_amendments"
    )
    writer = (
        monitors.daily_amendments(stream_df)
        .writeStream.format("noop")
        .outputMode("complete")
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=settings.output_dir
    )
    query.awaitTermination()
    assert (
        500
        < sum(state.numRowsTotal for state in query.lastProgress.stateOperators)
        <= 520
    )


def test_ledger_read_is_filtered_to_policies_in_batch(spark, tmp_path):
    def make_batch(amend_no, *polnos):
        rows = [
            make_amendment(100 * amend_no + polno, amend_no, make_component(polno))
            for polno in polnos
        ]
        return make_dataframe(spark, rows, AMENDMENTS_SCHEMA)

    ledger = AmendmentLedger(Folder(spark, tmp_path))
    ledger.record(make_batch(1, *range(50)))
    ledger.record(make_batch(2, 7, 8))
    with ledger.table.patched_rows_of(make_batch(3, 7)) as existing_df:
        assert sorted_rows(existing_df.select("polno", "amend_no")) == [(7, 2)]
        plan = get_query_plan(existing_df.union(existing_df))
    assert count_table_scans(plan, "patches") == 1 and "EqualTo(polno,7)" in plan


def test_orphan_table_stores_only_current_and_retracted_orphans(
    spark, awkward_book, settings
):
    orphans_df = jobs.stream_savings_orphans(spark, awkward_book, settings)
    patches_df = spark.read.parquet(
        f"{settings.output_dir}/savings_orphans/policies/patches"
    )
    assert patches_df.filter("is_header").count() == orphans_df.count() > 0


def run_after_each_file(spark, tmp_path, settings, job, batches):
    data_dir = write_book(tmp_path / "book")
    for rows in batches:
        append_table_file(data_dir, SOURCE_TABLE_BY_JOB[job], rows)
        yield sorted_rows(job(spark, data_dir, settings))


def test_orphan_is_permanently_retracted_when_protection_arrives(
    spark, tmp_path, settings
):
    batches = [[make_component(1, plan)] for plan in ("R7SD", "R7PD", "R7SD")]
    results = run_after_each_file(
        spark, tmp_path, settings, jobs.stream_savings_orphans, batches
    )
    assert list(results) == [[(1, 1, 1_000)], [], []]


def test_policy_is_emitted_once_when_second_distinct_rider_arrives(
    spark, tmp_path, settings
):
    batches = [[make_component(1, plan)] * 2 for plan in ("CM01", "HI01", "CM02")]
    results = run_after_each_file(
        spark, tmp_path, settings, jobs.stream_rider_policies, batches
    )
    assert list(results) == [[], [(1,)], [(1,)]]


def test_out_of_order_amendment_does_not_restore_deleted_policy(
    spark, tmp_path, settings
):
    batches = [
        [make_amendment(1, 9, {"polno": 1}, "D")],
        [make_amendment(2, 8, make_component(1))],
    ]
    results = run_after_each_file(
        spark, tmp_path, settings, jobs.stream_amendment_upsert, batches
    )
    assert list(results) == [[(1, 9, True, 0, 0, 0)]] * 2
