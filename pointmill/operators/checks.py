"""Row-level validation: null checks, range checks and quarantine of invalid components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.functions.columns import any_of, prevent_filter_pushdown, quoted
from pointmill.functions.dates import is_real_date
from pointmill.operators.components import filter_model_point_components
from pointmill.operators.fields import fields
from pointmill.operators.lookups import Lookups, with_channel, with_distributor
from pointmill.operators.skew import broadcast_if_small

MODEL_JOIN_CONDITION = (
    "packcode_orig = model.packcode AND plan = model.product AND _dist = model.dist"
)

# Maps each failure reason to the condition that a valid model point must satisfy.
POINT_RANGE_CHECKS = {
    "no_model": "filename != ''",
    "bad_premium": "annual_prem > 0",
    "bad_cover": "sum_assured > 0",
    "bad_age": "age_at_entry BETWEEN 0 AND 120",
    "bad_term": "pol_term_y > 0",
    "bad_payment_term": "prem_paybl_y > 0",
}
POINT_CHECK_COLUMNS = (
    "polno",
    "product",
    "filename",
    "annual_prem",
    "sum_assured",
    "age_at_entry",
    "pol_term_y",
    "prem_paybl_y",
)


def has_null(df: DataFrame) -> Column:
    """Return a predicate that is true for rows with a null in any column of `df`."""
    return any_of(*(F.isnull(df[quoted(name)]) for name in df.columns))


def find_rows_with_nulls(df: DataFrame) -> DataFrame:
    """Return rows with a null in at least one column. Empty strings do not count as null."""
    return df.filter(has_null(df))


def find_non_positive_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is zero or negative. Nulls are handled by the null check."""
    return df.filter(F.col(column) <= 0)


def build_precheck_table(inforce: DataFrame, lookups: Lookups) -> DataFrame:
    """Join model point components to their channel and all product model lookup columns.

    Unmatched lookups produce nulls, including in the model's join keys. Supports streaming input.
    """
    enriched = with_channel(
        with_distributor(filter_model_point_components(inforce), lookups.distributors),
        lookups.channels,
    )
    projected = enriched.selectExpr(
        "polno",
        "packcode AS packcode_orig",
        "plan",
        "partner",
        "branchcode",
        "ppstat",
        "spcode",
        "dist AS _dist",
    )
    models = broadcast_if_small(lookups.product_models).alias("model")
    return projected.join(models, F.expr(MODEL_JOIN_CONDITION), "left").drop("_dist")


def format_failure_reasons(failures: dict[str, Column]) -> Column:
    """Return the comma-separated names of the failed checks, or an empty string if all pass."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in failures.items())
    )


def with_failure_reasons(inforce: DataFrame) -> DataFrame:
    """Add `reasons`, listing the validation failures that would abort or distort the run."""
    field = fields()
    is_valid_doi = field.has_real_entry_date
    is_valid_dob = is_real_date(F.col("dob1"))
    failures = {
        "no_plan": F.col("plan").isNull(),
        "bad_doi": ~is_valid_doi,
        "bad_dob1": ~is_valid_dob,
        "born_after_entry": is_valid_doi
        & is_valid_dob
        & (F.col("dob1") > F.col("doi")),
        "bad_sex": field.sex.isNull(),
        "bad_premium": F.zeroifnull(field.annual_prem) <= 0,
        "bad_cover": F.zeroifnull(field.cur_sa) <= 0,
    }
    return inforce.withColumn(
        "reasons", prevent_filter_pushdown(format_failure_reasons(failures))
    )


def split_valid_and_invalid(inforce: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split components into valid and invalid rows. Invalid rows keep all columns plus `reasons`."""
    validated = with_failure_reasons(inforce)
    return validated.filter("reasons = ''").drop("reasons"), validated.filter(
        "reasons != ''"
    )


def find_out_of_range_points(points: DataFrame) -> DataFrame:
    """Return model points unusable in a projection, with the checked columns and `reasons`."""
    failures = {
        name: F.expr(f"({rule}) IS NOT TRUE")
        for name, rule in POINT_RANGE_CHECKS.items()
    }
    return (
        points.selectExpr(*POINT_CHECK_COLUMNS)
        .withColumn(
            "reasons", prevent_filter_pushdown(format_failure_reasons(failures))
        )
        .filter("reasons != ''")
    )
