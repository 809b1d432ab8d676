"""Configure the import path and Arrow batch size for Python workers."""

import gc
import os
from functools import cache
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import SparkSession

from pointmill.session import get_unset_settings

# Keep batches small: each is copied several times off-heap, and tasks split it further anyway.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_LIBRARY_PARENT = str(Path(__file__).resolve().parents[2])


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session for the operators without overriding an explicitly set batch size."""
    for key, value in get_unset_settings(spark, BATCH_SETTINGS).items():
        spark.conf.set(key, value)
    _set_worker_import_path(spark)


@cache
def settle_worker() -> None:
    """Exclude a worker's imported modules from the garbage collection run after every task."""
    if TaskContext.get():
        gc.freeze()


def _set_worker_import_path(spark: SparkSession) -> None:
    """Add the library's location on the driver to the workers' PYTHONPATH.

    This supports a checkout on a single machine or a shared mount. Other clusters must install the
    library or distribute it with `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_PARENT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_PARENT])
