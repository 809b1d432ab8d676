"""Spark session setup and tuning. The jobs also run in any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site per expression takes longer than planning a wide table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One build generates more classes than the default codegen cache holds. A larger cache and
    # class names without stage IDs avoid repeating the warm-up for each later month or batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

SQL_SETTINGS = {
    # Let AQE coalesce the partitions of a small cached result, so it is written as fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Late rows must not be dropped, so streaming state is never evicted. Store it on disk in RocksDB.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Component data is about 5x larger in memory than in Parquet, so each task sorts roughly 300 MB.
INPUT_BYTES_PER_PARTITION = 64 * 1024 * 1024

# Beyond this, shuffle blocks get so small that it is cheaper to let tasks spill.
MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(
    name: str = "pointmill", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, preserving SQL settings from `config` or the cluster."""
    settings = {**STARTUP_SETTINGS, **(config or {})}
    spark = SparkSession.builder.appName(name).config(map=settings).getOrCreate()
    for key, value in get_unset_settings(spark, SQL_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` not already set by the caller or the cluster."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the initial batch shuffle partition count from the input size, unless already configured.

    AQE coalesces small shuffle partitions, but cannot add more later.
    """
    if not any(
        spark.conf.get(key, None)
        for key in (SHUFFLE_PARTITIONS_SETTING, INITIAL_PARTITIONS_SETTING)
    ):
        num_partitions = max(
            input_bytes // INPUT_BYTES_PER_PARTITION,
            spark.sparkContext.defaultParallelism,
        )
        spark.conf.set(
            INITIAL_PARTITIONS_SETTING, min(num_partitions, MAX_SHUFFLE_PARTITIONS)
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial partition count for batch shuffles."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    )
