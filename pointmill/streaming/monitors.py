"""Data quality checks and running aggregations, as transformations on streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmill.functions.columns import alias_columns, row_count, total
from pointmill.functions.dates import to_date
from pointmill.operators import checks
from pointmill.operators.fields import fields
from pointmill.operators.lookups import Lookups
from pointmill.operators.reports import filter_by_start_year
from pointmill.settings import STANDARD_BASIS, Basis

NEW_BUSINESS_WINDOW_DAYS = 7
LATE_AFTER_HOURS = 24
DEDUPLICATION_SALT_BUCKETS = 1024


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Streaming deduplication shuffles all duplicates of a row to one task. A first pass salted by
    input partition limits that task to at most `DEDUPLICATION_SALT_BUCKETS` copies.
    """
    return _pre_deduplicate(stream).distinct()


def _pre_deduplicate(stream: DataFrame) -> DataFrame:
    salt = F.spark_partition_id() % DEDUPLICATION_SALT_BUCKETS
    return stream.withColumn("_lane", salt).distinct().drop("_lane")


def precheck_failures(inforce: DataFrame, lookups: Lookups) -> DataFrame:
    """Count checked and failed rows per partner for the null pre-check."""
    precheck_df = checks.build_precheck_table(inforce, lookups)
    counts = alias_columns(
        checked_count=row_count(), failed_count=F.count_if(checks.has_null(precheck_df))
    )
    return precheck_df.groupBy("partner").agg(*counts)


def premium_alerts(mortgage_points: DataFrame) -> DataFrame:
    """Return one alert per certificate, month and non-positive premium."""
    invalid_df = checks.find_non_positive_rows(mortgage_points, "annual_prem")
    return deduplicate_stream(invalid_df.select("cert_no", "val_month", "annual_prem"))


def aggregate_weekly_new_business(
    inforce: DataFrame, valuation_year: int, basis: Basis = STANDARD_BASIS
) -> DataFrame:
    """Total the year's new components and premium by partner in seven-day windows sliding daily."""
    field_exprs = fields(basis)
    # Use timestamp_ntz so that the session time zone cannot shift a start date to another day.
    start = to_date(F.col("doi")).cast("timestamp_ntz")
    return (
        filter_by_start_year(inforce, valuation_year)
        .filter(field_exprs.has_real_entry_date)
        .select("partner", *alias_columns(start=start, premium=field_exprs.annual_prem))
        .groupBy(
            F.window("start", f"{NEW_BUSINESS_WINDOW_DAYS} days", "1 day"), "partner"
        )
        .agg(*alias_columns(component_count=row_count(), annual_prem=total("premium")))
        .selectExpr("date(window.start) AS window_start", "* EXCEPT (window)")
    )


def daily_amendments(amendments: DataFrame) -> DataFrame:
    """Count distinct rows, amendments, policies and late rows by amendment date and change kind.

    Streams do not support exact distinct counts, so this deduplicates first and then counts. Each
    row is stored in state once. Amendments and policies can span very many rows, so they are
    pre-deduplicated together within each salt bucket, as in `deduplicate_stream`.
    """
    keys = ["date(amended_at) AS amend_date", "change_kind"]
    is_late = f"sent_at > amended_at + INTERVAL {LATE_AFTER_HOURS} HOURS"
    rows = amendments.selectExpr(
        *keys, "'row' AS subject", "row_id AS id", f"{is_late} AS is_late"
    )
    entities = _pre_deduplicate(
        amendments.selectExpr(*keys, "amend_no", "polno")
    ).selectExpr(
        "amend_date",
        "change_kind",
        "stack(2, 'amendment', amend_no, 'policy', polno) AS (subject, id)",
        "false AS is_late",
    )
    return (
        rows.union(entities)
        .distinct()
        .groupBy("amend_date", "change_kind")
        .agg(
            F.expr("count_if(subject = 'row') AS row_count"),
            F.expr("count_if(subject = 'amendment') AS amendment_count"),
            F.expr("count_if(subject = 'policy') AS policy_count"),
            F.expr("count_if(is_late) AS late_rows"),
        )
    )
