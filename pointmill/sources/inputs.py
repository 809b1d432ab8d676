"""Readers for input tables stored in a folder of Parquet tables or in a catalog database.

A missing table raises `FileNotFoundError`. A missing declared column raises `ValueError`, as it
would otherwise be read as nulls.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import NumericType, StructType

from pointmill.schemas import INPUT_SCHEMAS, columns
from pointmill.sources.folders import Folder

CATALOG_PREFIX = "catalog:"


class Inputs(ABC):
    """Interface for reading the tables in `INPUT_SCHEMAS` by name."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the declared columns, preserving their stored numeric types."""

    @abstractmethod
    def read_as_stored(self, name: str) -> DataFrame:
        """Read all stored columns, including undeclared ones."""

    @abstractmethod
    def stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        """Stream the same columns as `read`, using the options set on `reader`."""

    @abstractmethod
    def size(self) -> int | None:
        """Return the total size of all tables in bytes, or `None` if unknown."""


def open_inputs(spark: SparkSession, location: str) -> Inputs:
    """Return the `Inputs` for a folder path or a `catalog:DATABASE` location."""
    if str(location).startswith(CATALOG_PREFIX):
        return CatalogInputs(spark, location.removeprefix(CATALOG_PREFIX))
    return FolderInputs(Folder(spark, location))


class FolderInputs(Inputs):
    """Input tables stored as Parquet files or folders named NAME.parquet."""

    def __init__(self, folder: Folder) -> None:
        self.spark = folder.spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema(name)).parquet(
            self._table(name).path
        )

    def read_as_stored(self, name: str) -> DataFrame:
        df = self.spark.read.option("mergeSchema", True).parquet(self._table(name).path)
        _require_columns(name, df.schema)
        return df

    def stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        # Use a glob so that the streaming source accepts a single file as well as a folder.
        pattern = self.folder / f"{{{name}.parquet}}"
        return reader.schema(self._stored_schema(name)).parquet(pattern.path)

    def size(self) -> int:
        return self.folder.size()

    def _table(self, name: str) -> Folder:
        table_path = self.folder / f"{name}.parquet"
        if not table_path.exists():
            raise FileNotFoundError(f"there is no table {name} in {self.folder.path}")
        return table_path

    def _stored_schema(self, name: str) -> StructType:
        """Return the declared schema, with numeric types taken from the table's first file."""
        file_schema = self._table(name).parquet_schema()
        if file_schema is None:
            return INPUT_SCHEMAS[name]
        _require_columns(name, file_schema)
        column_types = {field.name: field.dataType for field in INPUT_SCHEMAS[name]}
        for field in file_schema:
            type_pair = field.dataType, column_types.get(field.name.lower())
            if all(isinstance(data_type, NumericType) for data_type in type_pair):
                column_types[field.name.lower()] = field.dataType
        return columns(**column_types)


class CatalogInputs(Inputs):
    """Input tables (in any format) or views registered as DATABASE.NAME in the session catalog."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.spark = spark
        self.database = database

    def read(self, name: str) -> DataFrame:
        return self.read_as_stored(name).select(INPUT_SCHEMAS[name].names)

    def read_as_stored(self, name: str) -> DataFrame:
        return self.spark.table(self._table(name))

    def stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        return reader.table(self._table(name)).select(INPUT_SCHEMAS[name].names)

    def size(self) -> None:
        return None

    def _table(self, name: str) -> str:
        qualified_name = f"{self.database}.{name}"
        if not self.spark.catalog.tableExists(qualified_name):
            raise FileNotFoundError(
                f"there is no table {name} in the database {self.database}"
            )
        _require_columns(name, self.spark.table(qualified_name).schema)
        return qualified_name


def _require_columns(name: str, schema: StructType) -> None:
    present = set(map(str.lower, schema.names))
    if missing := [
        column for column in INPUT_SCHEMAS[name].names if column not in present
    ]:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
