"""Data quality jobs that validate a run's inputs and outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmill.operators import audits, checks, history, lookup_audits, reconcile
from pointmill.operators.components import filter_inforce, normalise
from pointmill.settings import DEFAULTS, RunSettings
from pointmill.sources.book import Book
from pointmill.sources.folders import Folder, resolve_output_folder
from pointmill.sources.results import publish_results, read_table
from pointmill.sources.tables import SnapshotTable

# Default valuation month for the mortgage model point check, used when `settings.month` is unset.
MORTGAGE_CHECK_MONTH = 201812


def null_precheck(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """List components with a missing lookup entry or a null in a checked column.

    Overwrites the check table with all joined rows. The model lookup is read with all of its
    stored columns, so newly added columns are checked too.
    """
    book = Book(spark, data_dir, settings)
    joined_df = checks.build_precheck_table(book.inforce, book.lookups_in_full)
    table = SnapshotTable(
        resolve_output_folder(spark, settings) / "null_check", joined_df.schema
    )
    table.replace(joined_df)
    return checks.find_rows_with_nulls(table.read())


def non_positive_premium(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """List one month's mortgage model points whose annual premium is zero or negative."""
    points_df = Book(spark, data_dir, settings).table("mortgage_points")
    month = settings.month or MORTGAGE_CHECK_MONTH
    return checks.find_non_positive_rows(
        points_df.filter(F.col("val_month") == month), "annual_prem"
    )


def component_quarantine(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Write valid and invalid components to separate tables, and return the quarantine reasons."""
    valid_df, invalid_df = checks.split_valid_and_invalid(
        Book(spark, data_dir, settings).inforce
    )
    output = resolve_output_folder(spark, settings)
    tables = {"clean_components": valid_df, "quarantined_components": invalid_df}

    def write_staged(staging: Folder) -> None:
        for name, df in tables.items():
            df.write.parquet((staging / name).path)

    publish_results(output, tables, write_staged)
    quarantined_df = read_table(output / "quarantined_components", invalid_df.schema)
    return quarantined_df.select("polno", "plan", "doi", "reasons")


def lookup_misses(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """List the join keys missing from each lookup table, with the business affected."""
    book = Book(spark, data_dir, settings)
    return lookup_audits.find_missing_keys(book.inforce, book.lookups)


def repeated_lookup_keys(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """List duplicate keys in each lookup table, with the business affected by join fan-out."""
    book = Book(spark, data_dir, settings)
    return lookup_audits.find_duplicate_keys(book.inforce, book.lookups)


def product_model_usage(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Report conflicting, duplicate and unused keys in the model lookup."""
    book = Book(spark, data_dir, settings)
    return lookup_audits.audit_model_usage(
        book.inforce, book.distributors, book.product_models
    )


def fanout_audit(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Find policies where join fan-out would produce more model points than valued components."""
    book = Book(spark, data_dir, settings)
    return lookup_audits.find_join_fanout(book.inforce, book.lookups)


def column_null_profile(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Count nulls and blanks in every column of the in-force extract, per selling partner."""
    book = Book(spark, data_dir, settings)
    extract_df = (
        book.table_as_stored("policy_components") if book.is_current else book.extract
    )
    return audits.profile_nulls(filter_inforce(extract_df), by="partner")


def packed_date_audit(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Classify all packed dates as valid, missing, placeholder, other calendar era or invalid."""
    return audits.profile_dates(Book(spark, data_dir, settings).inforce)


def duplicate_components(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """List duplicate components in the extract, which would be valued more than once."""
    return audits.find_duplicates(Book(spark, data_dir, settings).inforce)


def riders_without_base(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """List policies with cover in force but no base, whose basic sum assured would be null."""
    return audits.find_riders_without_base(Book(spark, data_dir, settings).components)


def policy_consistency_audit(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Find policies whose components differ in package, partner, sex, birth date or mode."""
    return audits.find_inconsistent_policies(Book(spark, data_dir, settings).inforce)


def unit_price_outliers(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Detect incorrectly scaled unit counts or fund values from their implied unit price."""
    return audits.find_unit_price_outliers(Book(spark, data_dir, settings).inforce)


def control_totals(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Total the extract's rows and amounts by outcome: valued, merged or dropped (with reason)."""
    return audits.control_totals(Book(spark, data_dir, settings).components)


def portfolio_monthly_trend(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Range-check both portfolios' premiums by month, and report the month-on-month change."""
    book = Book(spark, data_dir, settings)
    return history.compute_premium_trend(
        filter_inforce(book.history), book.table("mortgage_points"), settings.basis
    )


def static_field_changes(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Find policies whose birth date, start date or sex changed between monthly extracts."""
    return history.find_static_field_changes(
        normalise(Book(spark, data_dir, settings).history)
    )


def late_reported_policies(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """List policies first reported after their start month, and those omitted from new business."""
    book = Book(spark, data_dir, settings)
    return history.find_late_reported_policies(
        book.inforce, book.prior_extracts, book.month
    )


def snapshot_reconciliation(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Reconcile in-force components with last month's by policy and plan, within a tolerance."""
    book = Book(spark, data_dir, settings)
    (prior_month,) = book.prior_extracts.agg(F.max("val_month")).first()
    prior_df = book.prior_extracts.filter(F.col("val_month") == prior_month)
    return reconcile.compare_snapshots(filter_inforce(prior_df), book.inforce)


def model_point_range_check(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """List model points whose model, premium, cover, age or terms are invalid for projection."""
    return checks.find_out_of_range_points(
        Book(spark, data_dir, settings).model_points()
    )


def model_point_reconciliation(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Compare the model points with rounding on (left) and off (right), column by column."""
    book = Book(spark, data_dir, settings)
    return reconcile.compare_model_points(
        book.model_points(rounding=True), book.model_points(rounding=False)
    )
