"""Helpers for comparing results as multisets of rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pointmill.catalog import load_reference_sql
from pointmill.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return sorted rows. Floats are the last sort keys, so rounding rarely affects the order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, counting duplicates and ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(f.name, str(f.type)) for f in t.schema] for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns differ: {[p for p in zip(actual_schema, expected_schema) if p[0] != p[1]]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_meets_specification(result_df: DataFrame, job, data_dir: str) -> None:
    """Assert that the result matches the job's reference SQL on the same input tables."""
    assert_same_rows(result_df, run_sql(load_reference_sql(job), data_dir))
