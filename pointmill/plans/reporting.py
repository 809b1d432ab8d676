"""Jobs that produce sign-off, sales and reinsurance reports on the book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmill.operators import estimates, history, reinsurance, reports
from pointmill.operators.components import filter_inforce, normalise
from pointmill.operators.skew import filter_by_policies
from pointmill.settings import DEFAULTS, RunSettings
from pointmill.sources.book import Book
from pointmill.sources.folders import Folder, resolve_output_folder
from pointmill.sources.results import publish_results, read_table
from pointmill.sources.tables import MonthlyTable, SnapshotTable


def inforce_summary(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Summarise the book by channel and model name, with channel subtotals and a grand total."""
    book = Book(spark, data_dir, settings)
    return reports.inforce_summary(book.inforce, book.lookups, settings.basis)


def new_business_by_channel(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Report the year's new business by channel and month, split into single and regular premium."""
    book = Book(spark, data_dir, settings)
    return reports.summarise_new_business_by_channel(
        book.inforce, book.distributors, book.channels, book.year, settings.basis
    )


def policy_summary(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Return one row per in-force policy, with its plans and its premium by cover type."""
    return reports.summarise_policies(
        Book(spark, data_dir, settings).inforce, settings.basis
    )


def model_point_grouping(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Aggregate components into weighted cells of similar risks, preserving totals."""
    return reports.group_into_cells(
        Book(spark, data_dir, settings).inforce, settings.basis
    )


def reinsurance_cessions(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Report gross, ceded and retained cover by month, plan and entry year."""
    return reinsurance.compute_cessions(
        filter_inforce(Book(spark, data_dir, settings).history), settings.basis
    )


def largest_risks(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """List each partner's top 20 policies by cover retained after reinsurance."""
    return reinsurance.largest_risks(
        Book(spark, data_dir, settings).inforce, settings.basis
    )


def policy_movements(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Report monthly policy movements: continuing, new, reinstated, terminated and vanished."""
    book = Book(spark, data_dir, settings)
    return history.compute_movements(normalise(book.history), book.months)


def policy_history_spans(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Write the policy history, one row per span of months with unchanged in-force cover."""
    book = Book(spark, data_dir, settings)
    spans_df = history.build_cover_spans(normalise(book.history), book.months)
    table = SnapshotTable(
        resolve_output_folder(spark, settings) / "policy_history", spans_df.schema
    )
    table.replace(spans_df)
    return table.read()


def approx_sum_assured_quantiles(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Estimate sum assured quantiles per plan, for assessing retention limits and thresholds."""
    return estimates.estimate_cover_quantiles(Book(spark, data_dir, settings).inforce)


def approx_policy_counts(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Estimate monthly and cumulative distinct policy counts per partner from stored sketches.

    The run month's sketches are always recomputed. Earlier months are computed only if missing.
    """
    book = Book(spark, data_dir, settings)
    month_col = F.col("val_month")
    folder = resolve_output_folder(spark, settings) / "policy_sketches"
    table = MonthlyTable(folder, estimates.POLICY_SKETCHES_SCHEMA)
    pending_df = book.history.filter(
        ~month_col.isin(table.months()) | (month_col == book.month)
    )
    table.put_months(
        estimates.build_policy_sketches(filter_inforce(pending_df)), also=[book.month]
    )
    return estimates.estimate_policy_counts_to_date(
        table.read().filter(month_col <= book.month)
    )


def validation_sample(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Sample policies for manual review, stratified by package and plan, and write their components."""
    inforce_df = Book(spark, data_dir, settings).inforce
    output = resolve_output_folder(spark, settings)
    sample_df = estimates.stratified_sample(inforce_df)

    def write_staged(staging: Folder) -> None:
        sample_df.write.parquet((staging / "sample_draws").path)
        staged_sample_df = read_table(staging / "sample_draws", sample_df.schema)
        filter_by_policies(inforce_df, staged_sample_df).write.parquet(
            (staging / "sample_components").path
        )

    publish_results(output, ["sample_draws", "sample_components"], write_staged)
    return read_table(output / "sample_draws", sample_df.schema)
