"""Builders for small test corpora. All words, addresses and labels are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pointmill.catalog import load_reference_sql
from tests.compare import assert_same_rows

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sé",
    "vor",
    "ni",
    "ba",
    "dü",
    "fe",
    "gus",
    "po",
    "zi",
]

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "a\x00b", "日本語 🙂 é", "y" * 30_000]


def generate_words(seed: object, count: int) -> list[str]:
    """Generate seeded random words, a few of which occur frequently."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from tuples, with up to three partitions."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (vec_id, embedding) tuples."""
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' output and intermediate columns.

    Also add a map column with a dot in its name. Spark can neither sort nor hash maps.
    """
    column_names = """id node key count size score weight label kept component_id copies vector words rank
        seed start row target n_words licenses passages removed_words payload page toxic draw
        number epochs cut_off"""
    clashing_exprs = [f"'mine' AS {name}" for name in column_names.split()]
    return rows.selectExpr(
        "*", *clashing_exprs, "map('owner', 'mine') AS `crawl.headers`"
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(spark: SparkSession, job, data_dir: str) -> None:
    """Assert that the job's output matches its reference SQL on the same input tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        expected = connection.sql(load_reference_sql(job)).to_arrow_table()
    assert_same_rows(job(spark, data_dir), expected)
