"""Folder operations on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from pointmill.settings import RunSettings
from pointmill.workspace import new_shared_path

RUN_MARKER_PREFIX = "_STARTED_AS_"
STAGING_PREFIX = "_staging-"

_SCHEMA_CONVERTER = (
    "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter"
)


class Folder:
    """A path on a Hadoop file system; `folder / "name"` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        ]

    def size(self) -> int:
        """Return the recursive size in bytes. Raises `FileNotFoundError` if the path is missing."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        return self._file_system.getContentSummary(self._location).getLength()

    def parquet_schema(self) -> StructType | None:
        """Return the schema of the first Parquet file at or under this path, if there is one.

        Reads a single footer directly, whereas Spark's reader would list all files and run a job.
        Partition columns (`NAME=VALUE` subfolders) are appended as strings.
        """
        status = self._first_data_file(self._file_system.getFileStatus(self._location))
        if status is None:
            return None
        jvm = self.spark._jvm
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        file_schema = (
            reader.readFooter(hadoop_conf, status).getFileMetaData().getSchema()
        )
        converter = getattr(jvm, _SCHEMA_CONVERTER)(self.spark._jconf)
        schema = StructType.fromJson(json.loads(converter.convert(file_schema).json()))
        relative_path = status.getPath().toString().removeprefix(self.uri())
        for name in re.findall(r"/([^/=]+)=[^/]*(?=/)", relative_path):
            schema.add(name, "string")
        return schema

    def _first_data_file(self, status):
        if status.isFile():
            return status
        for entry in self._file_system.listStatus(status.getPath()):
            is_hidden = entry.getPath().getName().startswith(("_", "."))
            if not is_hidden and (data_file := self._first_data_file(entry)):
                return data_file
        return None

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._file_system.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder. Fails if the file already exists."""
        overwrite = False
        self._file_system.create((self / name)._location, overwrite).close()

    def pin(self, label: str) -> None:
        """Record the run settings label on first use. Raises `ValueError` if it later differs."""
        labels = [
            name.removeprefix(RUN_MARKER_PREFIX)
            for name in self.names()
            if name.startswith(RUN_MARKER_PREFIX)
        ]
        if not labels:
            self.mark(RUN_MARKER_PREFIX + label)
        elif labels != [label]:
            raise ValueError(
                f"{self.path} was started as {labels[0]} and cannot go on as {label}"
            )

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def staging(
        self, keep_if: Callable[["Folder"], bool] | None = None
    ) -> Iterator["Folder"]:
        """Yield a temporary staging subfolder that is hidden from Spark's readers.

        The subfolder is deleted on exit unless `keep_if` returns true for it.
        """
        staging_folder = self / f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        staging_folder.make()
        try:
            yield staging_folder
        finally:
            if not (keep_if and keep_if(staging_folder)):
                recursive = True
                self._file_system.delete(staging_folder._location, recursive)


def resolve_output_folder(spark: SparkSession, settings: RunSettings) -> Folder:
    """Return the configured output folder, defaulting to a new path in the shared folder."""
    return Folder(spark, settings.output_dir or new_shared_path(spark))
