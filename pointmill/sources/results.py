"""Write-once result tables. Results are signed off, so they are never overwritten."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pointmill.sources.folders import STAGING_PREFIX, Folder

WRITE_COMPLETE_MARKER = "_ALL_WRITTEN"


def read_table(folder: Folder, schema: StructType) -> DataFrame:
    """Read a plain Parquet table with the given schema."""
    return folder.spark.read.schema(schema).parquet(folder.path)


def publish_results(
    output: Folder, names: Collection[str], write: Callable[[Folder], object]
) -> None:
    """Call `write` to put the named results in a staging folder, then move them to `output`.

    A failed write is cleaned up. Once all results are written, they count as committed: if a run
    is interrupted while moving them, the rest stay staged and the next run finishes the move
    instead of writing again. Otherwise, raises `FileExistsError` up front if any result exists.
    """

    def list_pending(staging: Folder) -> list[str]:
        entries = staging.names()
        return [
            name
            for name in names
            if name in entries and WRITE_COMPLETE_MARKER in entries
        ]

    def move_pending(staging: Folder) -> None:
        for name in list_pending(staging):
            (staging / name).move_to(output / name)

    entries = output.names()
    missing = [name for name in names if name not in entries]
    for entry in entries:
        if (
            missing
            and entry.startswith(STAGING_PREFIX)
            and list_pending(output / entry) == missing
        ):
            move_pending(output / entry)
            return
    if conflicts := [name for name in names if name in entries]:
        raise FileExistsError(
            f"will not overwrite {', '.join(conflicts)} in {output.path}"
        )
    with output.staging(keep_if=lambda staging: bool(list_pending(staging))) as staging:
        write(staging)
        staging.mark(WRITE_COMPLETE_MARKER)
        move_pending(staging)


def write_result(df: DataFrame, output: Folder, name: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back."""
    publish_results(
        output, [name], lambda staging: df.write.parquet((staging / name).path)
    )
    return read_table(output / name, df.schema)


def register_results(output: Folder, names: Collection[str], database: str) -> None:
    """Register stored results in a catalog database as external tables with the same names.

    Results that are already registered are skipped. If a name belongs to a different table,
    raises `FileExistsError` without registering anything.
    """
    spark = output.spark

    def is_registered(name: str) -> bool:
        result_files = spark.read.parquet((output / name).path).inputFiles()
        return set(spark.table(f"{database}.{name}").inputFiles()) == set(result_files)

    missing = [
        name for name in names if not spark.catalog.tableExists(f"{database}.{name}")
    ]
    if conflicts := [
        name for name in names if name not in missing and not is_registered(name)
    ]:
        raise FileExistsError(
            f"will not replace {', '.join(conflicts)} in the database {database}"
        )
    for name in missing:
        spark.catalog.createTable(
            f"{database}.{name}", (output / name).uri(), "parquet"
        )
