"""Age at entry (age nearest birthday), and terms defined by an end age.

Ages are null unless both packed dates have eight digits. Negative ages are preserved so that
data quality checks can detect them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointmill.functions.columns import first_matching_label
from pointmill.functions.dates import month_day_of, month_of, year_of
from pointmill.settings import AgeRule

# Six months, as a difference between two MMDD numbers.
HALF_YEAR_MMDD = 600

# The legacy rule subtracts a year when both the birth year and month are below these cutoffs.
EARLY_BIRTH_YEAR = 1940
EARLY_BIRTH_MONTH = 4


def _mmdd_offset_from_birthday(entry: Column, birth: Column) -> Column:
    return month_day_of(entry) - month_day_of(birth)


def legacy_exception_reason(entry: Column, birth: Column) -> Column:
    """Return the reason the legacy rule forces the prior year's birthday, or null if none."""
    is_early_birth = (year_of(birth) < EARLY_BIRTH_YEAR) & (
        month_of(birth) < EARLY_BIRTH_MONTH
    )
    return first_matching_label(
        {
            "born_before_1940": is_early_birth,
            "half_year_birthday": _mmdd_offset_from_birthday(entry, birth)
            == -HALF_YEAR_MMDD,
        }
    )


def age_at_entry(
    entry: Column, birth: Column, rule: AgeRule = AgeRule.LEGACY
) -> Column:
    """Return the age nearest birthday at entry, rounding up at exactly six months.

    The legacy rule, used by stored valuations, differs in the two cases identified by
    `legacy_exception_reason`.
    """
    years = year_of(entry) - year_of(birth)
    offset = _mmdd_offset_from_birthday(entry, birth)
    nearest_age = (
        years
        + (offset >= HALF_YEAR_MMDD).cast("int")
        - (offset < -HALF_YEAR_MMDD).cast("int")
    )
    if rule is AgeRule.CORRECTED:
        return nearest_age
    return F.when(
        legacy_exception_reason(entry, birth).isNull(), nearest_age
    ).otherwise(years - 1)


def term_in_years(
    term: Column, is_end_age: Column, age: Column, otherwise: Column
) -> Column:
    """Return the years from entry to the end age `term` if `is_end_age` is 1, else `otherwise`."""
    return F.when(is_end_age == 1, term - age).otherwise(otherwise)
