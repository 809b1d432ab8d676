"""Jobs that run individual stages of the model point build, for tracing a value's lineage."""

from pyspark.sql import DataFrame, SparkSession

from pointmill.operators import base_cover, commission, components, reinsurance, savings
from pointmill.operators.policy_facts import relabel_packages
from pointmill.settings import DEFAULTS, RunSettings
from pointmill.sources.book import Book


def inforce_components(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Return the in-force components with normalised codes."""
    return Book(spark, data_dir, settings).inforce


def component_recode(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Derive each component's sex code, frequency, rounded amounts, date parts and distributor."""
    book = Book(spark, data_dir, settings)
    return components.recode(book.inforce, book.distributors, settings.basis)


def entry_ages(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Compute each component's age at entry under both the legacy and corrected rules."""
    return components.compute_entry_ages(Book(spark, data_dir, settings).inforce)


def lookup_enrichment(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Enrich each component with its distributor, channel, model name and new-business flag."""
    book = Book(spark, data_dir, settings)
    return components.enrich(book.inforce, book.lookups, book.year)


def premium_allocation(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Compute each component's annual premium and the percentage allocated to units."""
    book = Book(spark, data_dir, settings)
    return components.premium_allocation(
        book.inforce, book.distributors, book.product_models, settings.basis
    )


def policy_terms(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Compute each component's policy and premium terms in years, converting end ages to terms."""
    book = Book(spark, data_dir, settings)
    return components.policy_terms(
        book.inforce, book.distributors, book.product_models, settings.basis
    )


def base_initial_sa(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Total the initial sum assured of each policy's base protection and savings components."""
    return base_cover.base_initial_sa(Book(spark, data_dir, settings).inforce)


def rider_sa_basic(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Add the basic sum assured: base components use their own, others that of the policy's base."""
    return base_cover.with_sa_basic(
        Book(spark, data_dir, settings).inforce, settings.basis
    )


def rider_policy_list(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """List policies that have both riders required by the commission scheme."""
    return commission.find_policies_with_both_riders(
        Book(spark, data_dir, settings).inforce
    )


def base_annual_premium(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Compute the base premiums for commission packages, with their implied cover and suffix."""
    return commission.compute_base_premiums(Book(spark, data_dir, settings).inforce)


def commission_packages(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Derive each qualifying policy's commission package: its package code plus B, C or D."""
    return commission.build_commission_packages(Book(spark, data_dir, settings).inforce)


def commission_eligibility(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Report commission eligibility or the first failed check per policy in the scheme's packages."""
    return commission.check_eligibility(Book(spark, data_dir, settings).inforce)


def package_relabel(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Label each component with its policy's commission package, defaulting to the original package."""
    return relabel_packages(Book(spark, data_dir, settings).inforce)


def protection_savings_merge(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Merge savings into protection components, keeping both total and individual amounts."""
    return savings.merge_savings(
        Book(spark, data_dir, settings).inforce, settings.basis
    )


def reinsurance_shares(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Compute each component's reinsurance flag and the percentage of its cover reinsured."""
    return reinsurance.compute_reinsured_shares(
        Book(spark, data_dir, settings).inforce, settings.basis
    )
