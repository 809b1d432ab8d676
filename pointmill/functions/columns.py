"""Column expression helpers shared by the rules and operators."""

from collections.abc import Mapping
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pointmill.schemas import TOTAL_MONEY


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `agg` and `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"


def any_of(*conditions: Column) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none matches."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def map_values(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small, non-empty mapping, returning null for missing keys."""
    entries = [F.lit(item) for item in chain.from_iterable(mapping.items())]
    return F.try_element_at(F.create_map(*entries), key)


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap an expensive `withColumn` expression so that later filters on it are not pushed down.

    Spark would otherwise inline the expression into the filter and evaluate it twice. The optimiser
    does not inline through a generator, and this one yields exactly one value per row.
    """
    return F.explode(F.array(column))


def total(amount: Column | str, data_type: DecimalType = TOTAL_MONEY) -> Column:
    """Return the exact sum of the non-null values, or null if there are none."""
    return F.sum(amount).cast(data_type.simpleString())


def sum_or_zero(amount: Column | str, data_type: DecimalType = TOTAL_MONEY) -> Column:
    """Return the exact sum of the non-null values, or zero if there are none."""
    return F.zeroifnull(F.sum(amount)).cast(data_type.simpleString())


def row_count() -> Column:
    """Count the rows in the group, including duplicates."""
    return F.expr("count(*)")


def count_distinct_policies() -> Column:
    """Return the exact count of distinct policies in the group."""
    return F.expr("count(DISTINCT polno)")
