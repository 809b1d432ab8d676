"""Premiums, cover and fund values. All arithmetic is decimal and propagates nulls."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointmill.functions.codes import BASE_KINDS, is_topup, plan_ending
from pointmill.functions.columns import map_values
from pointmill.schemas import POINT_MONEY

SINGLE_PREMIUM = "S"

# Payments per year by premium mode: single, yearly, half-yearly, quarterly, monthly.
PAYMENTS_PER_YEAR = {"S": 1, "Y": 1, "H": 2, "Q": 4, "M": 12}

# Subtracted from a fund value before rounding to cents, so that it almost always rounds down.
FUND_VALUE_ROUNDING_OFFSET = Decimal("0.00499")


def cast_to_model_point_amount(amount: Column) -> Column:
    """Cast an amount to the decimal type used in model points."""
    return amount.cast(POINT_MONEY.simpleString())


def payments_per_year(mode: Column) -> Column:
    """Return payments per year based only on the premium mode, or null for an unknown mode."""
    return map_values(mode, PAYMENTS_PER_YEAR)


def premium_frequency(mode: Column, plan: Column) -> Column:
    """Return payments per year. A top-up is paid once, even if it inherits the base's mode."""
    return F.when(is_topup(plan), 1).otherwise(payments_per_year(mode))


def is_single_payment(mode: Column, plan: Column) -> Column:
    """Return whether the premium is a single premium or a top-up. Never null."""
    return ((mode == SINGLE_PREMIUM) | is_topup(plan)).eqNullSafe(True)


def annualise(payment: Column, frequency: Column) -> Column:
    """Convert a periodic payment to an annual amount."""
    return cast_to_model_point_amount(payment * frequency)


def ordinary_premium(premium: Column, rounding: bool) -> Column:
    """Floor the ordinary premium if rounding is enabled. Extra premiums are never floored."""
    return F.floor(premium) if rounding else premium


def round_sum_assured(sum_assured: Column, rounding: bool) -> Column:
    """Round a sum assured to a whole amount (half away from zero) if rounding is enabled."""
    return cast_to_model_point_amount(F.round(sum_assured) if rounding else sum_assured)


def fund_value(units_value: Column) -> Column:
    """Round the value of the units down to cents, or up if within 0.00001 of the next cent."""
    return cast_to_model_point_amount(
        F.round(units_value - F.lit(FUND_VALUE_ROUNDING_OFFSET), 2)
    )


def basic_sum_assured(plan: Column, component_sa: Column, base_sa: Column) -> Column:
    """Return a base component's own initial sum assured, or the policy base's for any other."""
    return F.when(plan_ending(plan).isin(*BASE_KINDS), component_sa).otherwise(base_sa)
