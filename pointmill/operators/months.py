"""Helpers for the list of valuation months, which stays small regardless of portfolio size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pointmill.functions.columns import map_values

MAX_MONTHS = 12_000


def collect_by_month(df: DataFrame) -> dict[int, Row]:
    """Collect a DataFrame with one row per `val_month`. Raise if it exceeds `MAX_MONTHS` rows."""
    rows = df.orderBy("val_month").take(MAX_MONTHS + 1)
    if len(rows) > MAX_MONTHS:
        raise ValueError(f"val_month has more than {MAX_MONTHS} different values")
    return {row.val_month: row for row in rows}


def get_distinct_months(snapshots: DataFrame) -> list[int]:
    """Return the distinct `val_month` values in ascending order."""
    return list(collect_by_month(snapshots.select("val_month").distinct()))


def month_index(months: Sequence[int]) -> Column:
    """Return the zero-based index of `val_month` in `months`, which may have calendar gaps."""
    if not months:
        return F.lit(None).cast("int")
    return map_values(
        F.col("val_month"), {month: index for index, month in enumerate(months)}
    )
