"""Dates packed into integers as YYYYMMDD, and months packed as YYYYMM.

The extract contains sentinel values, numbers with too few digits and invalid dates. Parsing is
purely arithmetic, so these yield null instead of raising an error, with or without ANSI mode.
Date parts can be extracted from any eight-digit number, even if it is not a valid date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointmill.functions.columns import first_matching_label

SENTINEL_DATES = (0, 99_999_999)
DAYS_IN_MONTH = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
LEAP_DAY = 229

# Inclusive range of years treated as Buddhist Era, which is the Gregorian year plus 543.
BUDDHIST_ERA_YEARS = (2400, 2699)


def has_eight_digits(packed: Column) -> Column:
    """Return whether the value is a positive eight-digit number, as YYYYMMDD requires."""
    return packed.between(10_000_000, 99_999_999)


def _year(packed: Column) -> Column:
    return (packed / 10_000).cast("int")


def _month(packed: Column) -> Column:
    return (packed / 100).cast("int") % 100


def year_of(packed: Column) -> Column:
    """Return the YYYY part, or null unless the value has eight digits."""
    return F.when(has_eight_digits(packed), _year(packed))


def month_of(packed: Column) -> Column:
    """Return the MM part, or null unless the value has eight digits."""
    return F.when(has_eight_digits(packed), _month(packed))


def day_of(packed: Column) -> Column:
    """Return the DD part, or null unless the value has eight digits."""
    return F.when(has_eight_digits(packed), packed % 100)


def month_day_of(packed: Column) -> Column:
    """Return the MMDD part as one number, or null unless the value has eight digits."""
    return F.when(has_eight_digits(packed), packed % 10_000)


def is_real_date(packed: Column) -> Column:
    """Return whether the value is a valid eight-digit Gregorian date. Never null."""
    year = _year(packed)
    is_leap_year = year % F.when(year % 100 == 0, 400).otherwise(4) == 0
    is_day_in_range = (packed % 100).between(
        1, F.get(F.lit(DAYS_IN_MONTH), _month(packed) - 1)
    )
    is_valid_day = is_day_in_range | ((packed % 10_000 == LEAP_DAY) & is_leap_year)
    return (has_eight_digits(packed) & is_valid_day).eqNullSafe(True)


def to_date(packed: Column) -> Column:
    """Convert a packed date to a date column, returning null if it is invalid."""
    return F.when(
        is_real_date(packed), F.make_date(_year(packed), _month(packed), packed % 100)
    )


def months_before(packed: Column, month: Column) -> Column:
    """Count calendar months from a packed date to YYYYMM, ignoring days; null for invalid dates."""
    years = (month / 100).cast("int") - _year(packed)
    return F.when(is_real_date(packed), years * 12 + month % 100 - _month(packed))


def date_verdict(packed: Column) -> Column:
    """Return the label of the first validation check that the packed date fails, or 'valid'."""
    return first_matching_label(
        {
            "missing": packed.isNull(),
            "placeholder": packed.isin(*SENTINEL_DATES),
            "wrong_length": ~has_eight_digits(packed),
            "other_era": _year(packed).between(*BUDDHIST_ERA_YEARS),
            "impossible": ~is_real_date(packed),
        },
        otherwise="valid",
    )
