"""Temporary Parquet checkpoints for operators that make multiple passes over their data.

Checkpointing truncates the lineage, so losing an executor recomputes at most the current step. It
also turns an aggregate into a plain scan, which matters for hot keys: Spark splits skewed join
partitions only if both sides come directly from a shuffle.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pointmill.llm.workers import prepare_workers
from pointmill.session import configured
from pointmill.sources.folders import Folder
from pointmill.workspace import get_shared_folder

Store = Callable[[DataFrame], DataFrame]

STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A step's shuffle files are no longer needed once it is checkpointed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that checkpoints DataFrames to the shared folder, cleaning up on exit.

    Call `pointmill.workspace.materialise` inside the context for results that must outlive it.
    """
    prepare_workers(spark)
    step_ids = itertools.count()
    with Folder(spark, get_shared_folder(spark)).staging() as folder, configured(
        spark, STEP_SETTINGS
    ):

        def store(df: DataFrame) -> DataFrame:
            path = (folder / f"step-{next(step_ids)}").path
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield store
