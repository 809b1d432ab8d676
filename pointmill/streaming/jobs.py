"""Streaming jobs. Each takes `(spark, data_dir, settings)` and returns its current output table."""

from pyspark.sql import DataFrame, SparkSession

from pointmill.operators import amendments, commission, savings
from pointmill.operators.components import filter_inforce
from pointmill.settings import DEFAULTS, RunSettings
from pointmill.sources.amended import AmendedModelPoints, AmendmentLedger
from pointmill.sources.book import Book
from pointmill.sources.folders import resolve_output_folder
from pointmill.sources.tables import AppendOnlyTable, PolicyTable
from pointmill.streaming import monitors
from pointmill.streaming.sinks import append_rows, apply_batches, write_running_totals
from pointmill.workspace import persisted


def stream_null_precheck(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Count null pre-check failures per partner as components arrive."""
    book = Book(spark, data_dir, settings)
    inforce = filter_inforce(book.stream("policy_components"))
    failures = monitors.precheck_failures(inforce, book.lookups_in_full)
    return write_running_totals(
        failures, resolve_output_folder(spark, settings) / "precheck_failures"
    )


def stream_premium_check(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Emit one alert per certificate, month and non-positive premium as mortgage points arrive."""
    alerts = monitors.premium_alerts(
        Book(spark, data_dir, settings).stream("mortgage_points")
    )
    return append_rows(
        alerts, resolve_output_folder(spark, settings) / "premium_alerts"
    )


def stream_new_business(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Aggregate the year's new business per partner in seven-day sliding windows on start date."""
    book = Book(spark, data_dir, settings)
    inforce = filter_inforce(book.stream("policy_components"))
    job_folder = (
        resolve_output_folder(spark, settings) / f"weekly_new_business_{book.year}"
    )
    job_folder.pin(settings.basis.label)
    return write_running_totals(
        monitors.aggregate_weekly_new_business(inforce, book.year, settings.basis),
        job_folder,
    )


def stream_daily_amendments(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Monitor the amendment feed by amendment date: volumes, affected policies and late rows."""
    daily_counts = monitors.daily_amendments(
        Book(spark, data_dir, settings).stream("policy_amendments")
    )
    return write_running_totals(
        daily_counts, resolve_output_folder(spark, settings) / "daily_amendments"
    )


def stream_rider_policies(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Emit each commission candidate once, in the micro-batch where its second rider arrives."""
    inforce = filter_inforce(
        Book(spark, data_dir, settings).stream("policy_components")
    )
    candidates = commission.find_policies_with_both_riders(inforce)
    job_folder = resolve_output_folder(spark, settings) / "commission_candidates"
    candidate_table = AppendOnlyTable(
        job_folder / "policies", candidates.schema, key=["polno"]
    )
    apply_batches(candidates, job_folder, candidate_table.add_new, mode="update")
    return candidate_table.read()


def stream_savings_orphans(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Track policies with savings but no protection, removing each once its protection arrives."""
    inforce = filter_inforce(
        Book(spark, data_dir, settings).stream("policy_components")
    )
    status = savings.get_split_base_status(inforce)
    job_folder = resolve_output_folder(spark, settings) / "savings_orphans"
    orphan_table = PolicyTable(
        job_folder / "policies", status.drop("is_orphaned").schema
    )

    def update_orphans(batch_df: DataFrame) -> None:
        orphaned_df = batch_df.filter("is_orphaned").drop("is_orphaned")
        protected_df = batch_df.filter("NOT is_orphaned")
        with persisted(batch_df), orphan_table.patched_rows_of(
            protected_df
        ) as resolved_df:
            orphan_table.patch(orphaned_df.union(resolved_df), orphaned_df)

    apply_batches(
        status.filter("savings_count > 0"), job_folder, update_orphans, mode="update"
    )
    return orphan_table.read()


def stream_amendment_upsert(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Track each amended policy's latest state, handling late, out-of-order and duplicate rows."""
    job_folder = resolve_output_folder(spark, settings) / "policy_states"
    ledger = AmendmentLedger(job_folder / "amendments")
    apply_batches(
        Book(spark, data_dir, settings).stream("policy_amendments"),
        job_folder,
        ledger.record,
    )
    return amendments.policy_states(ledger.table.read())


def stream_model_points(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Incrementally update the stored model points and new business from the amendment feed."""
    book = Book(spark, data_dir, settings)
    store = AmendedModelPoints(book, resolve_output_folder(spark, settings))
    feed = book.stream("policy_amendments")
    store.start()
    apply_batches(feed, store.folder, store.apply)
    return store.inforce.read()
