"""Row-level component transformations. None of them shuffles the components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmill.functions import codes, dates
from pointmill.functions.amounts import cast_to_model_point_amount
from pointmill.functions.columns import alias_columns, quoted
from pointmill.functions.products import new_business_flag
from pointmill.operators.fields import fields
from pointmill.operators.lookups import (
    Lookups,
    with_distributor,
    with_lookups,
    with_model,
)
from pointmill.settings import STANDARD_BASIS, AgeRule, Basis

# Matches every letter that uppercases to the I of "IF". Parquet supports predicate pushdown on a
# prefix but not on a normalised value, so this lets scans skip row groups with no in-force rows.
MAY_BE_IN_FORCE = "ppstat LIKE 'I%' OR ppstat LIKE 'i%' OR ppstat LIKE 'ı%'"


def normalise(df: DataFrame) -> DataFrame:
    """Normalise every string column, preserving leading spaces and empty strings."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: codes.normal_spelling(df[quoted(name)]) for name in string_columns}
    )


def filter_inforce(extract: DataFrame) -> DataFrame:
    """Return the normalised in-force rows of a raw extract or stream."""
    return normalise(extract.filter(MAY_BE_IN_FORCE)).filter(
        F.col("ppstat") == codes.IN_FORCE
    )


def filter_model_point_components(inforce: DataFrame) -> DataFrame:
    """Return the components that produce their own model point."""
    return inforce.filter(codes.has_own_model_point(F.col("plan")))


def recode(
    inforce: DataFrame, distributors: DataFrame, basis: Basis = STANDARD_BASIS
) -> DataFrame:
    """Map codes, apply the basis to amounts, split dates into parts and add the distributor."""
    field, birth_date = fields(basis), F.col("dob1")
    return with_distributor(inforce, distributors).select(
        "polno",
        "packcode",
        "plan",
        "dist",
        *alias_columns(
            sex=field.sex,
            prem_freq=field.prem_freq,
            component=codes.component_label(F.col("plan")),
            init_sa=field.init_sa,
            cur_sa=field.cur_sa,
            op=cast_to_model_point_amount(field.op),
            e_yr=field.entry_year,
            e_mo=field.entry_month,
            e_day=field.entry_day,
            b_yr=dates.year_of(birth_date),
            b_mo=dates.month_of(birth_date),
            b_day=dates.day_of(birth_date),
        ),
    )


def compute_entry_ages(inforce: DataFrame) -> DataFrame:
    """Compute each component's age at entry under both the legacy and corrected rules."""
    ages = alias_columns(
        age_at_entry=fields(Basis(age_rule=AgeRule.LEGACY)).age_at_entry,
        age_corrected=fields(Basis(age_rule=AgeRule.CORRECTED)).age_at_entry,
    )
    return inforce.select("polno", "plan", "doi", "dob1", *ages)


def enrich(inforce: DataFrame, lookups: Lookups, valuation_year: int) -> DataFrame:
    """Enrich each component with its distributor, channel, model name and new business flag."""
    derived = alias_columns(
        channel_code=F.col("spcode"),
        filename=fields().filename,
        nb_ind=new_business_flag(F.col("doi"), valuation_year),
    )
    return with_lookups(inforce, lookups).select(
        "polno", "plan", "doi", "dist", "spcode", *derived
    )


def premium_allocation(
    inforce: DataFrame,
    distributors: DataFrame,
    product_models: DataFrame,
    basis: Basis = STANDARD_BASIS,
) -> DataFrame:
    """Compute each component's annual premium breakdown, loadings and unit allocation rate."""
    field = fields(basis)
    premiums = alias_columns(
        **field.annual_prem_parts,
        annual_prem_xh_pc=F.col("sub_risk"),
        annual_prem_xo_pc=F.lit(0),
        annual_prem=field.annual_prem,
        alloc_pc=field.alloc_pc,
    )
    enriched = with_model(with_distributor(inforce, distributors), product_models)
    return enriched.select("polno", "plan", *premiums)


def policy_terms(
    inforce: DataFrame,
    distributors: DataFrame,
    product_models: DataFrame,
    basis: Basis = STANDARD_BASIS,
) -> DataFrame:
    """Compute age at entry and the policy and payment terms in years for model point components."""
    field = fields(basis)
    return (
        with_model(
            with_distributor(filter_model_point_components(inforce), distributors),
            product_models,
        )
        .withColumn("age_at_entry", field.age_at_entry)
        .select("polno", "plan", "age_at_entry", *alias_columns(**field.terms))
    )
