"""Mutable Parquet tables with atomic commits, which stay readable after an interrupted write.

Each write goes to a new `commit=N` folder and becomes visible only once its commit marker exists.
An interrupted write leaves no marker, so readers skip it and the next write uses the next commit
ID. Folders are never renamed, overwritten or deleted, which also suits object stores. Concurrent
writers are not supported.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StructType

from pointmill.functions.columns import quoted
from pointmill.operators.skew import (
    MAX_NAMED_POLICIES,
    filter_by_policies,
    broadcast_or_skew_join,
    skew_join,
)
from pointmill.schemas import INT, columns, concat_schemas
from pointmill.sources.folders import Folder
from pointmill.workspace import persisted

COMMIT_MARKER = "_COMMITTED"

# Suffixed with the patch's compaction level and the ID of the first commit it covers.
COMPACTION_MARKER = "_FOLDED-"


def require_schema(rows: DataFrame, schema: StructType) -> None:
    """Raise `ValueError` unless column names and types match `schema` exactly, ignoring order."""
    expected = {(field.name, field.dataType.simpleString()) for field in schema}
    actual = set(rows.dtypes)
    if actual != expected:
        raise ValueError(
            f"columns differ from the table's: missing {sorted(expected - actual)}, "
            f"unexpected {sorted(actual - expected)}"
        )


def _list_partition_values(folder: Folder, key: str) -> list[int]:
    """Return the integer values of the folder's `key=N` partitions, in ascending order."""
    prefix = f"{key}="
    return sorted(
        int(name[len(prefix) :]) for name in folder.names() if name.startswith(prefix)
    )


class CommittedTable(ABC):
    """Base class for commit-based tables. Subclasses define which commits are read."""

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self.folder = folder
        self.schema = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._newest_first())

    def commits(self) -> list[int]:
        """Return the IDs of completed commits, oldest first."""
        return sorted(self._newest_first())

    def read(self) -> DataFrame:
        """Read the current state of the table, which is empty before the first commit."""
        return self._scan(map(self._at, self._needed())).select(
            *map(quoted, self.schema.names)
        )

    def superseded(self) -> list[str]:
        """Return the commit paths that no new reader needs, for retention tooling to expire."""
        active_ids = self._needed()
        older_ids = (
            n
            for n in _list_partition_values(self.folder, "commit")
            if n < max(active_ids, default=0)
        )
        return [
            self._at(commit_id).path
            for commit_id in older_ids
            if commit_id not in active_ids
        ]

    @abstractmethod
    def _needed(self) -> list[int]:
        """Return the IDs of the commits that make up the current table state."""

    def _newest_first(self) -> Iterator[int]:
        commit_ids = reversed(_list_partition_values(self.folder, "commit"))
        return (n for n in commit_ids if (self._at(n) / COMMIT_MARKER).exists())

    def _at(self, commit_id: int) -> Folder:
        return self.folder / f"commit={commit_id}"

    @contextmanager
    def _new_commit(self) -> Iterator[Folder]:
        commit = self._at(
            max(_list_partition_values(self.folder, "commit"), default=0) + 1
        )
        yield commit
        commit.mark(COMMIT_MARKER)

    def _scan(self, folders: Iterable[Folder], **extra_columns: DataType) -> DataFrame:
        """Read the given folders, including the `commit` partition column."""
        paths = [folder.path for folder in folders]
        schema = concat_schemas(self.schema, columns(commit=INT, **extra_columns))
        reader = self.folder.spark.read.schema(schema)
        return (
            reader.option("basePath", self.folder.path) if paths else reader
        ).parquet(*paths)


class SnapshotTable(CommittedTable):
    """A table in which each commit is a full snapshot."""

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`."""
        with self._new_commit() as commit:
            rows.write.parquet(commit.path)

    def _needed(self) -> list[int]:
        return list(islice(self._newest_first(), 1))


class AppendOnlyTable(CommittedTable):
    """An append-only table with one row per key, partitioned by `split_by`."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        split_by: Sequence[str] = (),
    ) -> None:
        super().__init__(folder, schema)
        self.key = list(key)
        self.split_by = list(split_by)

    def add_new(self, rows: DataFrame) -> None:
        """Append rows whose key is not yet in the table. Input keys must be unique and non-null."""
        if self.exists():
            rows = rows.join(self.read().select(*self.key), self.key, "left_anti")
        with self._new_commit() as commit:
            rows.write.partitionBy(self.split_by).parquet(commit.path)

    def _needed(self) -> list[int]:
        return self.commits()


class MonthlyTable(CommittedTable):
    """A table partitioned by month, where each month can be read or replaced independently.

    `schema` excludes the `val_month` partition column.
    """

    def months(self) -> list[int]:
        """Return the committed months in ascending order."""
        return sorted(self._commit_by_month())

    def put_month(self, month: int, rows: DataFrame) -> None:
        """Replace one month's partition with `rows`, even if empty. Other months are unchanged."""
        require_schema(rows, self.schema)
        with self._new_commit() as commit:
            rows.write.parquet((commit / f"val_month={month}").path)

    def put_months(self, rows: DataFrame, also: Sequence[int] = ()) -> None:
        """Atomically replace each `val_month` in `rows`, plus those in `also` even if empty."""
        require_schema(rows, concat_schemas(self.schema, columns(val_month=INT)))
        with self._new_commit() as commit:
            rows.write.partitionBy("val_month").parquet(commit.path)
            for month in also:
                (commit / f"val_month={month}").make()

    def read(self) -> DataFrame:
        """Read all months. Filters on `val_month` benefit from partition pruning."""
        folders = (
            self._at(n) / f"val_month={m}" for m, n in self._commit_by_month().items()
        )
        return self._scan(folders, val_month=INT).drop("commit")

    def _commit_by_month(self) -> dict[int, int]:
        return {
            m: n
            for n in self.commits()
            for m in _list_partition_values(self._at(n), "val_month")
        }

    def _needed(self) -> list[int]:
        return list(self._commit_by_month().values())


class _Patch(NamedTuple):
    """A patch covering commits `first` through `number`, compacted `level` times."""

    number: int
    level: int
    first: int


class PolicyTable(CommittedTable):
    """A merge-on-read table that can upsert or delete policies without rewriting the others.

    `base` holds an optional initial snapshot. Each commit is a patch containing the new rows and
    one header row per replaced policy. Readers take each policy from the latest patch that lists
    it. Every `max_patches` patches at one level are compacted into one at the next level, so write
    amplification grows only logarithmically with the history. The base is never rewritten.
    """

    def __init__(
        self, folder: Folder, schema: StructType, max_patches: int = 20
    ) -> None:
        if max_patches < 2:
            raise ValueError("it takes at least two patches to fold")
        super().__init__(folder / "patches", schema)
        self.base = SnapshotTable(folder / "base", schema)
        self.max_patches = max_patches

    def patch(self, policies: DataFrame, rows: DataFrame) -> DataFrame:
        """Replace all rows for `policies` with `rows`, and return the written rows.

        `policies` must include every policy in `rows`. A listed policy with no rows is deleted.
        """
        with self.patching(policies, rows) as written_df:
            return written_df

    @contextmanager
    def patching(self, policies: DataFrame, rows: DataFrame) -> Iterator[DataFrame]:
        """Like `patch`, but yield the written rows and commit only if the `with` block succeeds."""
        self._fold()
        with self._new_commit() as commit:
            self._write(commit, policies, rows)
            patch_df = self._scan([commit], is_header=BooleanType())
            yield patch_df.filter("NOT is_header").selectExpr(*self.schema.names)

    def read(self) -> DataFrame:
        """Read the base snapshot with all patches applied."""
        policies, rows = self._resolve(self._needed())
        if self.base.exists():
            rows = rows.unionByName(
                broadcast_or_skew_join(self.base.read(), policies, "left_anti")
            )
        return rows

    def patched_rows(self) -> DataFrame:
        """Return the current rows of all patched policies, without reading the base."""
        return self._resolve(self._needed())[1]

    @contextmanager
    def patched_rows_of(self, policies: DataFrame) -> Iterator[DataFrame]:
        """Yield `patched_rows` filtered to `policies`, cached for the duration of the block.

        Patches are scanned once, and rows of other policies are not shuffled. For a small set of
        policies, the filter is pushed down to the scan, enabling data skipping in the sorted files.
        """
        commit_ids = self._needed()
        patch_df = self._stored(commit_ids)
        policy_keys = policies.select("polno").distinct().take(MAX_NAMED_POLICIES + 1)
        if len(policy_keys) <= MAX_NAMED_POLICIES:
            patch_df = patch_df.filter(
                F.col("polno").isin([row.polno for row in policy_keys])
            )
        else:
            patch_df = filter_by_policies(patch_df, policies)
        with persisted(patch_df), persisted(
            self._resolve(commit_ids, patch_df)[1]
        ) as rows:
            yield rows

    def _fold(self) -> None:
        while patches := self._patches():
            same_level = list(
                takewhile(lambda patch: patch.level == patches[0].level, patches)
            )
            if len(same_level) < self.max_patches:
                return
            with self._new_commit() as commit:
                self._write(
                    commit, *self._resolve([patch.number for patch in same_level])
                )
                commit.mark(
                    f"{COMPACTION_MARKER}{same_level[0].level + 1}-{same_level[-1].first}"
                )

    def _stored(self, commit_ids: Sequence[int]) -> DataFrame:
        return self._scan(map(self._at, commit_ids), is_header=BooleanType())

    def _resolve(
        self, commit_ids: Sequence[int], patch_df: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the policies in these patches and each policy's rows from its latest patch."""
        patch_df = self._stored(commit_ids) if patch_df is None else patch_df
        latest = (
            patch_df.filter("is_header")
            .groupBy("polno")
            .agg(F.max("commit").alias("newest"))
        )
        rows = patch_df.filter("NOT is_header")
        if len(commit_ids) > 1:
            rows = skew_join(rows, latest, "inner").filter("commit = newest")
        return latest.select("polno"), rows.selectExpr(*self.schema.names)

    @staticmethod
    def _write(commit: Folder, policies: DataFrame, rows: DataFrame) -> None:
        header_df = (
            policies.select("polno").distinct().withColumn("is_header", F.lit(True))
        )
        data_df = rows.withColumn("is_header", F.lit(False))
        patch_df = data_df.unionByName(header_df, allowMissingColumns=True)
        patch_df.sortWithinPartitions("polno").write.parquet(commit.path)

    def _patches(self) -> list[_Patch]:
        """Return the active patches, newest first."""
        patches: list[_Patch] = []
        for commit_id in reversed(_list_partition_values(self.folder, "commit")):
            if patches and commit_id >= patches[-1].first:
                continue
            entries = self._at(commit_id).names()
            if COMMIT_MARKER in entries:
                compactions = (
                    name.split("-")[1:]
                    for name in entries
                    if name.startswith(COMPACTION_MARKER)
                )
                patches.append(
                    _Patch(commit_id, *map(int, next(compactions, (0, commit_id))))
                )
        return patches

    def _needed(self) -> list[int]:
        return [patch.number for patch in self._patches()]
