"""Checkpointing and caching helpers for intermediate results that must survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` folder. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pointmill-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/pointmill-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing `rows` to the shared folder, which also gives size statistics."""
    spark = rows.sparkSession
    path = new_shared_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within a `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
