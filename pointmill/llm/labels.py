"""Label aggregation and cross-validation folds for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def average_labels_by_id(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return the mean `label` per `id`, ignoring null ids and labels other than 0 and 1."""
    cast_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    valid_df = cast_df.filter(F.col("id").isNotNull() & F.col("label").isin(0.0, 1.0))
    return valid_df.groupBy("id").agg(F.avg("label").alias("label"))


def in_fold(id_col: str, fold: int, folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo `folds` is `fold`. A null id is in no fold."""
    checksum = F.crc32(F.col(id_col).cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold)
