"""Cluster embeddings by a cosine similarity threshold, using an exact metric range join.

On the unit sphere the threshold corresponds to a distance `r`. Each vector is assigned to the
Voronoi cell of its nearest pivot. If `x` is within `r` of a vector in the cell of pivot `q`, the
triangle inequality gives `d(x, q) <= d(x, own pivot) + 2r`, and `x` is within `r` of the hyperplane
between the two cells. Vectors that pass both tests are replicated to that cell as visitors, and
cells are then joined independently in tiles of bounded size.

Links are counted and contracted within each task, so pairs are never shuffled. Vectors within
`r / 2` of their pivot form a clique (the core), so links in a large core are counted without
pairwise comparison.

The result is exact for any pivots, but pruning depends on the data. Clustered vectors are
replicated to few cells; uniformly distributed high-dimensional vectors are replicated to most,
making the join quadratic.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmill.llm.arrays import pack_bytes, row_bounds, unpack_bytes
from pointmill.llm.components import connected_components, merge_roots
from pointmill.llm.scratch import scratch
from pointmill.llm.tiles import CORE, RIM, TILE_KEY, VISITOR, replicate_to_tiles
from pointmill.llm.vectors import (
    DistinctVectors,
    to_matrix,
    rowwise_cosine_similarity,
    deduplicate_vectors,
    normalise_rows,
    filter_valid_vectors,
)
from pointmill.workspace import materialise

# Well above the floating-point error of a distance or cosine; always applied conservatively.
TOLERANCE = 1e-6

_ROW_BATCH_SIZE = 256


def find_similar_vectors(
    df: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    max_pivots: int = 2048,
    block_size: int = 8192,
) -> DataFrame:
    """Link all vectors with cosine similarity >= `threshold`, computed in double precision.

    Returns each row's integer id, `n_links` (the number of other ids directly linked to it),
    `component_id` (the smallest id in its connected component) and `kept` (whether that is its own
    id). Other input columns are ignored, and empty input gives an empty result.

    Rows dropped by `filter_valid_vectors` have no links; a row with a null id has a null component
    and is kept. Rows with the same id are treated as one vector and get the same result. Shorter
    vectors are zero-padded.
    """
    radius = math.sqrt(max(2 - 2 * threshold, 0))
    with scratch(df.sparkSession) as store:
        vectors = deduplicate_vectors(
            store(filter_valid_vectors(df, id_col, vector_col)), store
        )
        assign_cells = partial(
            _assign_cells, _select_pivots(vectors, threshold, max_pivots), radius
        )
        schema = "node long, copies long, vector binary, cell int, role int, visits array<int>"
        assignments = store(vectors.nodes.mapInArrow(assign_cells, schema))
        cells = store(_count_cell_members(assignments, block_size))
        links = store(_links_in_tiles(assignments, cells, threshold, block_size))
        links = links.union(_links_in_cores(assignments, cells))

        duplicate_links = assignments.select(
            "node", (F.col("copies") - 1).alias("links")
        )
        links_by_node = (
            links.select("node", "links").union(duplicate_links).groupBy("node")
        )
        forest = links.filter(F.col("node") != F.col("root")).select("node", "root")
        node_results = store(
            links_by_node.agg(F.sum("links").alias("links")).join(
                connected_components(forest, store), "node", "left"
            )
        )
        component = F.coalesce("component", "id")
        return materialise(
            df.select(F.col(id_col).cast("long").alias("id"))
            .join(vectors.members.join(node_results, "node"), "id", "left")
            .select(
                F.col("id").alias(id_col),
                F.coalesce("links", F.lit(0)).alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(F.col("id")).alias("kept"),
            )
        )


def _select_pivots(
    vectors: DistinctVectors, threshold: float, max_pivots: int
) -> np.ndarray:
    """Sample pivot vectors by hash.

    Candidates linked to an earlier one are dropped, so a tight cluster gets a single cell.
    """
    sample_size = min(math.isqrt(vectors.count) // 8 + 1, max_pivots)
    sample = (
        vectors.nodes.orderBy(F.xxhash64("node")).select("vector").take(sample_size)
    )
    candidates = pa.array([row.vector for row in sample], pa.list_(pa.float64()))
    unit_vectors = normalise_rows(to_matrix(candidates, vectors.dimensions))
    too_close = np.tril(
        unit_vectors @ unit_vectors.T >= min(threshold, 1 - TOLERANCE), -1
    )
    return unit_vectors[~too_close.any(axis=1)]


def _assign_cells(
    pivots: np.ndarray, radius: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each vector a cell and role, and list the cells it must be replicated to.

    For each pair of cells, vectors are replicated only from the higher index to the lower.
    """

    def distances_to_pivots(unit_vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * unit_vectors @ pivots.T, 0))

    pivot_distances = distances_to_pivots(pivots)
    for input_batch in batches:
        for start in range(0, len(input_batch), _ROW_BATCH_SIZE):
            batch = input_batch.slice(start, _ROW_BATCH_SIZE)
            matrix = to_matrix(batch["vector"], pivots.shape[1])
            distances = distances_to_pivots(normalise_rows(matrix))
            cell = distances.argmin(axis=1)
            min_dist = distances.min(axis=1, keepdims=True)
            replication_mask = (
                (np.arange(len(pivots)) < cell[:, None])
                & (distances <= min_dist + 2 * radius + TOLERANCE)
                & (
                    distances**2 - min_dist**2
                    <= 2 * radius * pivot_distances[cell] + TOLERANCE
                )
            )
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "copies": batch["copies"],
                    "vector": pack_bytes(matrix, row_bounds(matrix)),
                    "cell": cell.astype(np.int32),
                    "role": np.where(
                        min_dist[:, 0] <= radius / 2 - TOLERANCE, CORE, RIM
                    ).astype(np.int32),
                    "visits": pa.array(
                        map(np.flatnonzero, replication_mask), pa.list_(pa.int32())
                    ),
                }
            )


def _expand_cell_members(assignments: DataFrame) -> DataFrame:
    visitors = assignments.withColumns({"role": F.lit(VISITOR)}).withColumn(
        "cell", F.explode("visits")
    )
    return assignments.unionByName(visitors).drop("visits")


def _count_cell_members(assignments: DataFrame, block_size: int) -> DataFrame:
    """Count each cell's members by role.

    A core that fits in one block does not justify a separate tile and is counted as rim.
    """
    role = F.col("role")
    has_large_core = F.count_if(role == CORE) > block_size
    n_core = F.when(has_large_core, F.count_if(role == CORE)).otherwise(0)
    return (
        _expand_cell_members(assignments)
        .groupBy("cell")
        .agg(
            n_core.alias("n_core"),
            (F.count_if(role != VISITOR) - n_core).alias("n_rim"),
            F.count_if(role == VISITOR).alias("n_visitors"),
            F.sum(F.when(role == CORE, F.col("copies"))).alias("core_copies"),
            F.min(F.when(role == CORE, F.col("node"))).alias("core_root"),
        )
    )


def _links_in_cores(assignments: DataFrame, cells: DataFrame) -> DataFrame:
    # Safe to broadcast: there is at most one cell per pivot.
    cores = F.broadcast(cells.filter(F.col("n_core") > 0))
    links = (F.col("core_copies") - F.col("copies")).alias("links")
    core_members = assignments.filter(F.col("role") == CORE).join(cores, "cell")
    return core_members.select("node", links, F.col("core_root").alias("root"))


def _links_in_tiles(
    assignments: DataFrame, cells: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    role = F.when(F.col("n_core") == 0, F.greatest("role", F.lit(RIM))).otherwise(
        F.col("role")
    )
    members = (
        _expand_cell_members(assignments)
        .join(F.broadcast(cells), "cell")
        .withColumn("role", role)
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold)

    return (
        replicate_to_tiles(members, block_size)
        .select("cell", *TILE_KEY, "on_left", "on_right", "node", "copies", "vector")
        .groupBy("cell", *TILE_KEY)
        .applyInArrow(join_tile, "node long, links long, root long")
    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node's link count (weighted by copies) and component root in this tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    data, _ = unpack_bytes(tile["vector"].combine_chunks())
    matrix = data.view(np.float64).reshape(len(nodes), -1)
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    left_normalised = normalise_rows(matrix[left])
    right_normalised = normalise_rows(matrix[right])
    is_self_join = np.array_equal(left, right)

    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(left), _ROW_BATCH_SIZE):
        right_start = start if is_self_join else 0
        similarities = (
            left_normalised[start : start + _ROW_BATCH_SIZE]
            @ right_normalised[right_start:].T
        )
        candidates = np.flatnonzero(similarities >= threshold - TOLERANCE)
        rows, columns = np.unravel_index(candidates, similarities.shape)
        src = left[start + rows]
        dst = right[right_start + columns]
        is_match = src < dst if is_self_join else np.ones(len(candidates), bool)
        borderline = similarities.ravel()[candidates] < threshold + TOLERANCE
        is_match[borderline] &= (
            rowwise_cosine_similarity(matrix[src[borderline]], matrix[dst[borderline]])
            >= threshold
        )
        src, dst = src[is_match], dst[is_match]
        np.add.at(links, src, copies[dst])
        np.add.at(links, dst, copies[src])
        roots = merge_roots(roots, src, dst)
    return pa.table({"node": nodes, "links": links, "root": nodes[roots]}).filter(
        links > 0
    )
