"""Prepare embeddings for cosine similarity comparisons."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmill.llm.arrays import unpack_lists
from pointmill.llm.scratch import Store


class DistinctVectors(NamedTuple):
    """Deduplicated vectors. Identical vectors share one node, identified by their smallest id.

    `nodes` has the columns `node`, `vector` and `copies`; `members` has `node` and `id`.
    """

    nodes: DataFrame
    members: DataFrame
    count: int
    dimensions: int


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return `id` and `vector` (as doubles) for the rows with an integer id and a valid vector.

    A vector is invalid if it is null, empty or all zeros, or has null or non-finite components.
    If an id has several valid vectors, the one that sorts last is kept.
    """
    vector = F.col("vector")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return (
        df.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).cast("array<double>").alias("vector"),
        )
        .filter(
            F.col("id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def deduplicate_vectors(vectors: DataFrame, store: Store) -> DistinctVectors:
    """Deduplicate identical vectors so that duplicates add no comparisons."""
    nodes = store(
        vectors.groupBy("vector").agg(
            F.min("id").alias("node"), F.count("*").alias("copies")
        )
    )
    members = store(vectors.join(nodes, "vector").select("node", "id"))
    count, dimensions = nodes.select(F.count("*"), F.max(F.size("vector"))).first()
    return DistinctVectors(nodes, members, count, dimensions or 1)


def to_matrix(vectors: pa.Array, min_dimensions: int = 1) -> np.ndarray:
    """Stack valid vectors into a zero-padded matrix with at least `min_dimensions` columns.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    when its components are squared.
    """
    values, bounds = unpack_lists(vectors)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(vectors), lengths.max(initial=min_dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.sqrt(np.einsum("...i,...i", matrix, matrix))[..., None]


def rowwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity between corresponding rows of `left` and `right`."""
    shared_dims = min(left.shape[1], right.shape[1])
    dot_products = (left[:, :shared_dims] * right[:, :shared_dims]).sum(axis=1)
    return dot_products / (np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1))
