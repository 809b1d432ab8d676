"""Join the three manually maintained lookup tables to components.

Unmatched components are kept with null lookup columns. A duplicate lookup key duplicates the
component row, which `lookup_audits` detects. Null keys never match.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from pointmill.operators.skew import broadcast_if_small

MODEL_KEY = ["packcode", "plan", "dist"]


class Lookups(NamedTuple):
    """Normalised lookup tables."""

    distributors: DataFrame
    channels: DataFrame
    product_models: DataFrame


def with_distributor(df: DataFrame, distributors: DataFrame) -> DataFrame:
    """Add `dist`, the distributor code of the selling partner."""
    return df.join(broadcast_if_small(distributors), "partner", "left")


def with_channel(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Add `spcode`, the channel of the distributor."""
    return df.join(broadcast_if_small(channels), "dist", "left")


def rename_model_join_keys(product_models: DataFrame) -> DataFrame:
    """Rename the model lookup's join keys to match the component schema."""
    return product_models.withColumnRenamed("product", "plan")


def with_model(df: DataFrame, product_models: DataFrame) -> DataFrame:
    """Add model names and terms, joining on the package as sold, the plan and the distributor."""
    return df.join(
        broadcast_if_small(rename_model_join_keys(product_models)), MODEL_KEY, "left"
    )


def with_lookups(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Add distributor, channel and product model."""
    enriched = with_channel(
        with_distributor(df, lookups.distributors), lookups.channels
    )
    return with_model(enriched, lookups.product_models)
