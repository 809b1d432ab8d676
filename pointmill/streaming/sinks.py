"""Streaming sinks that write to stored tables. Each is idempotent if a micro-batch is replayed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pointmill.session import STREAM_SETTINGS, configured, get_unset_settings
from pointmill.sources.folders import Folder
from pointmill.sources.results import read_table
from pointmill.sources.tables import SnapshotTable


def _run_to_completion(writer: DataStreamWriter, job_folder: Folder) -> None:
    writer = writer.option("checkpointLocation", (job_folder / "checkpoint").path)
    # A streaming query copies the session configuration when it starts.
    with configured(
        job_folder.spark, get_unset_settings(job_folder.spark, STREAM_SETTINGS)
    ):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def apply_batches(
    stream: DataFrame,
    job_folder: Folder,
    func: Callable[[DataFrame], object],
    mode: str = "append",
) -> None:
    """Call `func` on each micro-batch. It must be idempotent, as batches can be replayed."""
    _run_to_completion(
        stream.writeStream.outputMode(mode).foreachBatch(
            lambda batch_df, _: func(batch_df)
        ),
        job_folder,
    )


def write_running_totals(totals: DataFrame, job_folder: Folder) -> DataFrame:
    """Snapshot a low-cardinality aggregate after each micro-batch and return the last snapshot."""
    table = SnapshotTable(job_folder / "totals", totals.schema)
    apply_batches(totals, job_folder, table.replace, mode="complete")
    return table.read()


def append_rows(stream: DataFrame, job_folder: Folder) -> DataFrame:
    """Append the stream's rows to a Parquet table exactly once and return the full table."""
    folder = job_folder / "rows"
    _run_to_completion(
        stream.writeStream.format("parquet").option("path", folder.path), job_folder
    )
    return read_table(folder, stream.schema)
