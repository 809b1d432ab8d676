"""Ingestion jobs for delivered files, late amendments and the monthly archive."""

from pyspark.sql import DataFrame, SparkSession

from pointmill.operators import amendments, extracts, reports
from pointmill.schemas import COMPONENTS_SCHEMA
from pointmill.settings import DEFAULTS, RunSettings
from pointmill.sources.book import Book
from pointmill.sources.folders import Folder, resolve_output_folder
from pointmill.sources.tables import AppendOnlyTable, MonthlyTable, SnapshotTable


def extract_file_controls(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Validate each delivered file against its trailer to detect truncation, gaps and duplicates."""
    return extracts.compute_file_controls(
        Book(spark, data_dir, settings).table("extract_lines")
    )


def extract_load(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Load delivered lines as typed components, quarantine invalid lines and report on every line.

    The table is partitioned by outcome: `loaded` holds the components, and the other partitions
    hold the raw text of quarantined lines. Lines written by an earlier run are skipped.
    """
    folder = resolve_output_folder(spark, settings) / "delivered_lines"
    table = AppendOnlyTable(
        folder, extracts.DELIVERED_LINES_SCHEMA, extracts.LINE_KEY, split_by=["outcome"]
    )
    table.add_new(
        extracts.parse_distinct_lines(
            Book(spark, data_dir, settings).table("extract_lines")
        )
    )
    return table.read().drop("line_text")


def amendment_upsert(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Merge all amendments into the extract and write the result as a new table version."""
    book = Book(spark, data_dir, settings)
    book.require_current()
    table = SnapshotTable(
        resolve_output_folder(spark, settings) / "amended_components",
        amendments.AMENDED_COMPONENTS_SCHEMA,
    )
    table.replace(
        amendments.apply_amendments(book.extract, book.table("policy_amendments"))
    )
    return table.read()


def snapshot_publish(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Publish the valuation month's extract to the snapshot archive and return totals by month.

    A new archive is seeded from `prior_components`. An extract whose schema differs from
    the archive's is rejected.
    """
    book = Book(spark, data_dir, settings)
    if not book.is_current:
        raise ValueError(f"only the valuation month can be published, not {book.month}")
    if settings.archive_dir:
        archive = MonthlyTable(Folder(spark, settings.archive_dir), COMPONENTS_SCHEMA)
    else:
        archive = MonthlyTable(
            resolve_output_folder(spark, settings) / "archive", COMPONENTS_SCHEMA
        )
    if not archive.exists():
        archive.put_months(book.table_as_stored("prior_components"))
    archive.put_month(book.month, book.table_as_stored("policy_components"))
    return reports.compute_snapshot_totals(archive.read())
