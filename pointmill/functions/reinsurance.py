"""Reinsurance rules: a surplus treaty on life cover and a capped quota share on illness cover."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointmill.functions.codes import LIFE_PLAN, is_illness_rider

# The insurer retains life cover up to the retention, and half of illness cover up to a limit.
LIFE_RETENTION = 2_500_000
ILLNESS_RETAINED_SHARE = Decimal("0.5")
ILLNESS_RETENTION = 1_000_000

LIFE_PC_DECIMALS = 6


def is_under_treaty(plan: Column) -> Column:
    """Return whether a reinsurance treaty applies to the plan."""
    return is_illness_rider(plan) | (plan == LIFE_PLAN)


def _has_surplus(plan: Column, cover: Column) -> Column:
    return (plan == LIFE_PLAN) & (cover > LIFE_RETENTION)


def reinsured_flag(plan: Column, cover: Column) -> Column:
    """Return 1 for all illness cover and for life cover above the retention, else 0."""
    return F.when(is_illness_rider(plan) | _has_surplus(plan, cover), 1).otherwise(0)


def reinsured_pc(plan: Column, cover: Column) -> Column:
    """Return the percentage of cover ceded, or null for illness cover that is zero or null."""
    illness_pc = F.when(
        cover > int(ILLNESS_RETENTION / ILLNESS_RETAINED_SHARE),
        100 - 100 * ILLNESS_RETENTION / cover.cast("double"),
    ).when(cover != 0, float(100 * (1 - ILLNESS_RETAINED_SHARE)))
    life_pc = F.round(100 - 100 * LIFE_RETENTION / cover, LIFE_PC_DECIMALS).cast(
        "double"
    )
    return (
        F.when(is_illness_rider(plan), illness_pc)
        .when(_has_surplus(plan, cover), life_pc)
        .otherwise(0.0)
    )


def retained_cover(plan: Column, cover: Column) -> Column:
    """Return the amount of cover retained by the insurer. Assumes `cover` is positive."""
    retained_share = cover * F.lit(ILLNESS_RETAINED_SHARE)
    return (
        F.when(
            is_illness_rider(plan), F.least(retained_share, F.lit(ILLNESS_RETENTION))
        )
        .when(_has_surplus(plan, cover), LIFE_RETENTION)
        .otherwise(cover)
    )
