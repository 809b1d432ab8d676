"""Rules for product model selection, premium allocation and the new business flag."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointmill.functions.dates import is_real_date, year_of

# Earliest entry date, as YYYYMMDD, to which the repriced models apply.
REPRICING_DATE = 20180515

# Percentage of premium allocated to units, and the model that always gets the higher rate.
LOW_ALLOCATION_PC = 95
HIGH_ALLOCATION_PC = 97
LOW_ALLOCATION_EXEMPT_MODEL = "U_SULT"


def model_name(entry: Column, original: Column, repriced: Column) -> Column:
    """Return the model in effect on the packed entry date, or null if the date is invalid."""
    return F.when(
        is_real_date(entry),
        F.when(entry < REPRICING_DATE, original).otherwise(repriced),
    )


def is_low_allocation(model: Column, annual_prem: Column, threshold: int) -> Column:
    """Return whether a non-null premium is below `threshold` and the model is not exempt."""
    return (annual_prem < threshold) & ~model.eqNullSafe(LOW_ALLOCATION_EXEMPT_MODEL)


def allocation_pc(model: Column, annual_prem: Column, threshold: int) -> Column:
    """Return the percentage of the premium allocated to units."""
    is_low = is_low_allocation(model, annual_prem, threshold)
    return F.when(is_low, LOW_ALLOCATION_PC).otherwise(HIGH_ALLOCATION_PC)


def new_business_flag(entry: Column, valuation_year: int) -> Column:
    """Return 1 if the packed entry date is in the valuation year, else 0."""
    return year_of(entry).eqNullSafe(valuation_year).cast("int")
