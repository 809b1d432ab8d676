"""Jobs that build, write and export the model points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmill.operators import amendments, reports, savings
from pointmill.operators.components import filter_inforce
from pointmill.operators.model_points import (
    build_model_points,
    sort_by_model_name,
    new_business,
)
from pointmill.operators.months import get_distinct_months
from pointmill.schemas import COMPONENTS_SCHEMA, MODEL_POINTS_SCHEMA
from pointmill.settings import DEFAULTS, RunSettings
from pointmill.sources.amended import AmendedModelPoints
from pointmill.sources.book import Book
from pointmill.sources.export import export_model_points
from pointmill.sources.folders import Folder, resolve_output_folder
from pointmill.sources.results import publish_results, read_table, write_result
from pointmill.sources.tables import MonthlyTable

INFORCE = "inforce"
NEW_BUSINESS = "new_business"
EXCEPTIONS = "exceptions"
RESULT_SCHEMAS = {
    INFORCE: MODEL_POINTS_SCHEMA,
    NEW_BUSINESS: MODEL_POINTS_SCHEMA,
    EXCEPTIONS: COMPONENTS_SCHEMA,
}


def month_end_run(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Write the in-force, new-business and savings exception tables, and return their counts.

    The tables are published only after all three are written. Existing ones are never overwritten.
    """
    book = Book(spark, data_dir, settings)
    output = resolve_output_folder(spark, settings)

    def write_staged(staging: Folder) -> None:
        _write_inforce(book, staging / INFORCE)
        _write_new_business(book, staging / INFORCE, staging / NEW_BUSINESS)
        savings.find_savings_without_protection(book.inforce).write.parquet(
            (staging / EXCEPTIONS).path
        )

    publish_results(output, RESULT_SCHEMAS, write_staged)
    (output / INFORCE).pin(book.label)
    return reports.compute_table_counts(
        {
            name: read_table(output / name, schema)
            for name, schema in RESULT_SCHEMAS.items()
        }
    )


def model_points_inforce(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Build and write the month's 53-column table of in-force model points."""
    output = resolve_output_folder(spark, settings)
    _publish_inforce(Book(spark, data_dir, settings), output)
    return read_table(output / INFORCE, MODEL_POINTS_SCHEMA)


def model_points_unrounded(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Build the model points without rounding sums assured or premiums."""
    return Book(spark, data_dir, settings).model_points(rounding=False)


def model_points_new_business(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Write the year's new business sorted by model name, and return its identifying columns.

    Rows are read from the stored in-force table, which is built first if it does not exist.
    """
    book = Book(spark, data_dir, settings)
    output = resolve_output_folder(spark, settings)

    def write_staged(staging: Folder) -> None:
        if not (output / INFORCE).exists():
            _publish_inforce(book, output)
        _write_new_business(book, output / INFORCE, staging / NEW_BUSINESS)

    publish_results(output, [NEW_BUSINESS], write_staged)
    return read_table(output / NEW_BUSINESS, MODEL_POINTS_SCHEMA).select(
        "polno", "product", "dist", "spcode", "entry_month", "filename"
    )


def savings_without_protection(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Write the components of policies that have savings but no protection to merge them into."""
    exceptions_df = savings.find_savings_without_protection(
        Book(spark, data_dir, settings).inforce
    )
    return write_result(
        exceptions_df, resolve_output_folder(spark, settings), EXCEPTIONS
    )


def model_point_export(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Export the model points as delimited text, one folder per model, and return the manifest."""
    points_df = Book(spark, data_dir, settings).model_points()
    return export_model_points(
        points_df, resolve_output_folder(spark, settings), "export"
    )


def model_points_refresh(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Rebuild stored model points for amended policies only, and return before/after counts."""
    book = Book(spark, data_dir, settings)
    store = AmendedModelPoints(book, resolve_output_folder(spark, settings))
    amendments_df = book.table("policy_amendments")
    store.start()
    store.apply(amendments_df)
    return amendments.compare_point_counts(
        amendments_df, store.inforce.base.read(), store.inforce.patched_rows()
    )


def month_backfill_restart(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Backfill model points for archived months not yet written, and return counts for all months."""
    book = Book(spark, data_dir, settings)
    table = MonthlyTable(
        resolve_output_folder(spark, settings) / "points_by_month", MODEL_POINTS_SCHEMA
    )
    table.folder.pin(settings.basis.label)
    for month in sorted(set(get_distinct_months(book.snapshots)) - set(table.months())):
        inforce_df = filter_inforce(book.snapshots.filter(F.col("val_month") == month))
        points_df = build_model_points(
            inforce_df, book.lookups, month // 100, settings.basis
        )
        table.put_month(month, points_df)
    return reports.count_model_points(table.read(), "val_month")


def _publish_inforce(book: Book, output: Folder) -> None:
    """Publish the in-force table.

    Raises if a table recovered from an interrupted run has a different month or basis.
    """
    publish_results(
        output, [INFORCE], lambda staging: _write_inforce(book, staging / INFORCE)
    )
    (output / INFORCE).pin(book.label)


def _write_inforce(book: Book, target: Folder) -> None:
    book.model_points().write.parquet(target.path)
    target.pin(book.label)


def _write_new_business(book: Book, inforce_folder: Folder, target: Folder) -> None:
    """Write the new-business table. Raises if the in-force table has a different month or basis."""
    inforce_folder.pin(book.label)
    sort_by_model_name(
        new_business(read_table(inforce_folder, MODEL_POINTS_SCHEMA))
    ).write.parquet(target.path)
