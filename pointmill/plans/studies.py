"""Jobs that test assumptions: what-if runs, experience studies and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from pointmill.models import clusters, cost_curve, fund_growth, lapse, mortgage_premium
from pointmill.operators import history, impacts, reinsurance
from pointmill.operators.components import filter_inforce, normalise
from pointmill.operators.months import get_distinct_months
from pointmill.settings import DEFAULTS, RunSettings
from pointmill.sources.book import Book
from pointmill.sources.folders import resolve_output_folder
from pointmill.sources.tables import SnapshotTable


def rounding_reconciliation(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Reconcile premium and cover per plan between a run with rounding and one without."""
    return impacts.compute_rounding_impact(Book(spark, data_dir, settings).inforce)


def age_rule_impact(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Measure the business whose entry age would change under the corrected age rule."""
    return impacts.compute_age_rule_impact(Book(spark, data_dir, settings).inforce)


def topup_mode_impact(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Measure the potential premium overstatement from top-ups recorded as instalments."""
    return impacts.compute_topup_mode_impact(
        Book(spark, data_dir, settings).inforce, settings.basis
    )


def allocation_level_sensitivity(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Measure how the premium allocated to units varies with the allocation level."""
    book = Book(spark, data_dir, settings)
    return impacts.compute_allocation_sensitivity(
        book.inforce, book.distributors, book.product_models, settings.basis
    )


def retention_limit_solve(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Find the retention limits at which given shares of life cover would be ceded."""
    return reinsurance.compute_retention_limits(Book(spark, data_dir, settings).inforce)


def lapse_experience(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Measure monthly lapse and surrender rates by payment mode and policy duration."""
    book = Book(spark, data_dir, settings)
    return history.compute_lapse_experience(normalise(book.history), book.months)


def lapse_propensity(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Train a lapse model on prior extracts, and backtest its scores against actual lapses."""
    book = Book(spark, data_dir, settings)
    prior_df = book.prior_extracts
    return lapse.backtest(
        filter_inforce(prior_df), get_distinct_months(prior_df), book.inforce
    )


def implied_fund_growth(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Solve for the annual growth rate implied by each component's premiums and fund value."""
    book = Book(spark, data_dir, settings)
    return fund_growth.compute_implied_growth(book.inforce, book.month)


def insurance_cost_curve(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Fit a curve of the charged cost of insurance against age, per plan and sex."""
    return cost_curve.fit_cost_curves(Book(spark, data_dir, settings).inforce)


def mortgage_premium_estimate(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Estimate premiums for mortgage model points without a valid one, using same-month data."""
    points_df = Book(spark, data_dir, settings).table("mortgage_points")
    return mortgage_premium.estimate_premiums(points_df)


def model_point_clusters(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Assign base covers to at most 50 clusters, and write a summary of each cluster."""
    covers_df = clusters.filter_clusterable_covers(
        Book(spark, data_dir, settings).inforce
    )
    assignments_df = clusters.assign_clusters(covers_df)
    summary_df = clusters.describe_clusters(assignments_df)
    SnapshotTable(
        resolve_output_folder(spark, settings) / "clusters", summary_df.schema
    ).replace(summary_df)
    return assignments_df
