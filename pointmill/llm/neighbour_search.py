"""Batched greedy beam search over a neighbour graph.

Each query keeps a beam of the nearest nodes seen so far. Each hop joins the nearest unexpanded
nodes with the graph and merges their neighbours into the beam. A query finishes once its top
candidates and nearly all others are expanded; the top candidates are then reranked by exact cosine
similarity.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pointmill.llm import arrays
from pointmill.llm.neighbour_graph import VectorEncoder, NeighbourGraph
from pointmill.llm.scratch import Store, scratch
from pointmill.llm.vectors import (
    to_matrix,
    rowwise_cosine_similarity,
    filter_valid_vectors,
)
from pointmill.workspace import materialise

# Candidates per requested neighbour that must be expanded and are reranked on the original vectors.
RERANK_CANDIDATES_PER_NEIGHBOUR = 10

# Fraction of a beam that may stay unexpanded. Another hop for so few would scan the whole graph.
STRAGGLER_FRACTION = 0.1

_NODE_LIST_TYPE = pa.list_(pa.int64())
_STATE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "code": pa.binary(),
        "beam": _NODE_LIST_TYPE,
        "similarities": pa.list_(pa.float64()),
        "expanded": _NODE_LIST_TYPE,
        "frontier": _NODE_LIST_TYPE,
    }
)


def search_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam_width: int = 320,
    expansions_per_hop: int = 256,
) -> DataFrame:
    """Find each query's `k` approximate nearest neighbours, excluding the query's own id.

    Returns `query_id`, `rank` (1-based, ties broken by smaller id), the neighbour's id and `score`,
    the double-precision cosine similarity of the original vectors. A wider beam improves recall.

    Queries rejected by `filter_valid_vectors` return no rows, and those that share an id are treated
    as one query. Other columns are ignored. Empty `queries` or an empty graph give an empty result.
    """
    finalists = RERANK_CANDIDATES_PER_NEIGHBOUR * k
    beam_width = max(beam_width, finalists)
    advance_beams = partial(_advance_beams, beam_width, finalists, expansions_per_hop)
    is_active = F.size("frontier") > 0
    with scratch(queries.sparkSession) as store:
        queries = store(
            graph.coder.encode(filter_valid_vectors(queries, id_col, vector_col))
        )
        states = [store(_init_beams(graph, queries))]
        while not (active_df := states[-1].where(is_active)).isEmpty():
            hop_df = _with_neighbourhoods(active_df, graph)
            states.append(
                store(
                    hop_df.mapInArrow(advance_beams, from_arrow_schema(_STATE_SCHEMA))
                )
            )
        finished_df = reduce(DataFrame.union, states).where(~is_active)
        candidates = finished_df.select(
            "id", F.explode(F.slice("beam", 1, finalists)).alias("node")
        )
        ranked_df = _rerank_exact(candidates, queries, graph, k, store)
        return materialise(ranked_df.withColumnRenamed("id", id_col))


def _init_beams(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Create empty beams, with each query's region entry points and own node as the frontier."""
    by_region = graph.coder.regions(queries).join(graph.entries, "region")
    by_id = queries.join(graph.vectors.members, "id")
    entry_points = by_region.select("id", "code", "node").union(
        by_id.select("id", "code", "node")
    )
    return entry_points.groupBy("id", "code").agg(
        F.array().cast("array<long>").alias("beam"),
        F.array().cast("array<double>").alias("similarities"),
        F.array().cast("array<long>").alias("expanded"),
        F.collect_set("node").alias("frontier"),
    )


def _with_neighbourhoods(active_df: DataFrame, graph: NeighbourGraph) -> DataFrame:
    """Add the frontier's `neighbours` and `scores`, computed in the partitions holding their codes."""
    score_udf = arrays.sliced_udf(
        partial(_score_neighbours, graph.coder), "array<double>"
    )
    scored_lists = F.collect_list(F.struct("neighbours", "scores"))
    scored_neighbours = (
        active_df.select("id", "code", F.explode("frontier").alias("node"))
        .join(graph.adjacency, "node")
        .select("id", "neighbours", score_udf("codes", "code").alias("scores"))
        .groupBy("id")
        .agg(
            *(
                F.flatten(scored_lists[name]).alias(name)
                for name in ("neighbours", "scores")
            )
        )
    )
    return active_df.join(scored_neighbours, "id")


def _score_neighbours(
    coder: VectorEncoder, neighbourhoods: pa.Array, queries: pa.Array
) -> pa.Array:
    codes, bounds = arrays.unpack_lists(neighbourhoods)
    query_vectors = coder.decode(queries)[arrays.segment_ids(bounds)]
    return arrays.pack_lists(
        np.einsum("ij,ij->i", coder.decode(codes), query_vectors), bounds
    )


def _advance_beams(
    width: int, finalists: int, expansions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        states = batch.select(["id", "code"]).to_pylist()
        for row_idx, state in enumerate(states):
            beam, beam_scores, expanded, frontier, neighbours = (
                batch[name][row_idx].values.to_numpy()
                for name in (
                    "beam",
                    "similarities",
                    "expanded",
                    "frontier",
                    "neighbours",
                )
            )
            neighbour_scores = batch["scores"][row_idx].values.to_numpy()
            nodes, first_idx = np.unique(
                np.concatenate([beam, neighbours]), return_index=True
            )
            similarities = np.concatenate([beam_scores, neighbour_scores])[first_idx]
            top_idx = np.argsort(-similarities, kind="stable")[:width]
            beam = nodes[top_idx]
            is_expanded = np.isin(beam, np.concatenate([expanded, frontier]))
            is_finished = (
                is_expanded[:finalists].all()
                and is_expanded.mean() >= 1 - STRAGGLER_FRACTION
            )
            state |= {
                "beam": beam,
                "similarities": similarities[top_idx],
                "expanded": beam[is_expanded],
                "frontier": [] if is_finished else beam[~is_expanded][:expansions],
            }
        yield pa.RecordBatch.from_pylist(states, _STATE_SCHEMA)


def _cosine_similarities(ones: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array(rowwise_cosine_similarity(to_matrix(ones), to_matrix(others)))


def _rerank_exact(
    candidates: DataFrame,
    queries: DataFrame,
    graph: NeighbourGraph,
    k: int,
    store: Store,
) -> DataFrame:
    # Only the k smallest ids of identical vectors can rank; keep one more in case one is the query.
    id_rank = (
        F.row_number().over(Window.partitionBy("node").orderBy("id")).alias("place")
    )
    members = store(
        graph.vectors.members.select("*", id_rank).where(F.col("place") <= k + 1)
    )
    score = arrays.sliced_udf(_cosine_similarities, "double")(
        "vector", "query_vector"
    ).alias("score")
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        candidates.join(graph.vectors.nodes, "node")
        .join(queries.select("id", F.col("vector").alias("query_vector")), "id")
        .select(F.col("id").alias("query_id"), "node", score)
        .join(members, "node")
        .where(F.col("id") != F.col("query_id"))
        .select(
            "query_id", F.row_number().over(score_window).alias("rank"), "id", "score"
        )
        .where(F.col("rank") <= k)
    )
