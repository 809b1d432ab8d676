"""Compute the initial sum assured of a policy's base cover, which is used to value its riders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.functions.amounts import basic_sum_assured
from pointmill.functions.codes import is_base
from pointmill.functions.columns import alias_columns, total
from pointmill.operators.fields import fields
from pointmill.operators.skew import skew_join
from pointmill.settings import STANDARD_BASIS, Basis


def base_initial_sa(inforce: DataFrame, output_column: str = "init_sa") -> DataFrame:
    """Sum the unrounded initial sum assured of the base rows for each policy that has a base."""
    return (
        inforce.filter(is_base(F.col("plan")))
        .groupBy("polno")
        .agg(total("init_sa").alias(output_column))
    )


def sa_basic(basis: Basis) -> Column:
    """Return a component's basic sum assured. Requires the policy's base total in `base_sa`."""
    return basic_sum_assured(F.col("plan"), fields(basis).init_sa, F.col("base_sa"))


def with_sa_basic(inforce: DataFrame, basis: Basis = STANDARD_BASIS) -> DataFrame:
    """Return each component's initial sum assured and basic sum assured (null without a base)."""
    components = inforce.select("polno", "plan", "init_sa")
    return skew_join(components, base_initial_sa(inforce, "base_sa"), "left").select(
        "polno",
        "plan",
        *alias_columns(init_sa=fields(basis).init_sa, sa_basic=sa_basic(basis))
    )
