"""DataFrame helpers that avoid name collisions with the caller's columns."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.functions.columns import prevent_filter_pushdown

# Results up to this size on disk are broadcast to avoid shuffling all texts.
MAX_BROADCAST_BYTES = 8 << 20


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, prevent_filter_pushdown(struct))
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def hash_struct(struct: Column) -> Column:
    """Hash a struct for tie-breaking.

    Unlike Spark's built-in hashes, this supports maps and is sensitive to the position of nulls.
    """
    return F.xxhash64(F.to_json(struct))


def deduplicate_by_id(df: DataFrame, id_col: str, *order_by: Column | str) -> DataFrame:
    """Keep the row with the largest `order_by` values for each id, dropping rows with a null id."""
    temp_col = temp_column_name()
    top_row = F.max_by(F.struct("*"), F.struct(*order_by)).alias(temp_col)
    return (
        df.filter(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(top_row)
        .select(f"{temp_col}.*")
    )
