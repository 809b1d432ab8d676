"""Build an approximate cosine k-NN graph with NN-descent (Dong, Charikar and Li, 2011).

A node's neighbourhood consists of its forward and reverse neighbours. Each pass joins the edges
with the vectors to collect every neighbourhood, then compares its members pairwise (the local
join): a neighbour of a neighbour replaces a more distant neighbour. A pair is compared only if at
least one member is `fresh`, meaning it was added in the previous pass. The initial neighbours come
from sorting the nodes by random hyperplane signatures.

Vectors are shuffled in single precision and compared in double precision, since cosine similarities
among near duplicates differ only from about the seventh digit on. No task holds an entire table,
and every list is bounded by the degree, even for hub nodes with a very high in-degree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointmill.llm import arrays
from pointmill.llm.scratch import Store, scratch
from pointmill.llm.vectors import (
    DistinctVectors,
    to_matrix,
    deduplicate_vectors,
    normalise_rows,
    filter_valid_vectors,
)
from pointmill.workspace import materialise

SIGNATURES = 4
SIGNATURE_BITS = 48

# Nodes compared pairwise in each leaf during initialisation, and nodes per search entry point.
LEAF_SIZE = 1024
NODES_PER_ENTRY = 16

_LEAVES_PER_TASK = 16
_NEIGHBOUR_LIST_SCHEMA = "node long, neighbours array<long>, similarities array<double>, fresh array<boolean>"


@dataclass(frozen=True)
class VectorEncoder:
    """Encodes vectors as packed float32 codes and as signatures with one bit per hyperplane."""

    dimensions: int
    entry_bits: int
    seed: int

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `code` and `signatures` columns computed from the `vector` column."""
        encoded = arrays.sliced_udf(
            self._encode, "code binary, signatures array<long>"
        )("vector")
        return df.select("*", encoded.alias("coded")).select(*df.columns, "coded.*")

    def regions(self, encoded_df: DataFrame) -> DataFrame:
        """Explode each row into its signature-prefix regions, from the whole space to the finest."""
        prefix_bits = [
            self.entry_bits * i // (SIGNATURES - 1) for i in range(SIGNATURES)
        ]
        regions = [
            F.shiftright(F.col("signatures")[i], SIGNATURE_BITS - bits) * SIGNATURES + i
            for i, bits in enumerate(prefix_bits)
        ]
        return encoded_df.withColumn("region", F.explode(F.array(regions)))

    def decode(self, codes: pa.Array) -> np.ndarray:
        """Decode a binary column into unit vectors. Each value may hold any number of codes."""
        matrix = (
            arrays.unpack_bytes(codes)[0].view(np.float32).reshape(-1, self.dimensions)
        )
        return normalise_rows(matrix.astype(np.float64))

    def _encode(self, vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, self.dimensions)[:, : self.dimensions]
        # Truncating a longer query can leave a zero vector, so fall back to an arbitrary direction.
        matrix[~matrix.any(axis=1)] = 1
        codes = matrix.astype(np.float32)
        shape = (SIGNATURES, self.dimensions, SIGNATURE_BITS)
        hyperplanes = np.random.default_rng(self.seed).normal(size=shape)
        signatures = ((matrix @ hyperplanes > 0) @ (1 << np.arange(SIGNATURE_BITS))).T
        return pa.StructArray.from_arrays(
            [
                arrays.pack_bytes(codes, arrays.row_bounds(codes)),
                arrays.pack_lists(signatures.ravel(), arrays.row_bounds(signatures)),
            ],
            ["code", "signatures"],
        )


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour index of materialised tables, reusable across searches.

    `adjacency` maps each `node` to the `neighbours` in its neighbourhood, including itself, and
    their `codes`. `entries` maps each `region` to the `node` used as its search entry point.
    """

    vectors: DistinctVectors
    adjacency: DataFrame
    entries: DataFrame
    coder: VectorEncoder


def build_neighbour_graph(
    df: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    degree: int = 24,
    max_passes: int = 4,
    min_updates: float = 0.1,
    seed: int = 0,
) -> NeighbourGraph:
    """Index rows that pass `filter_valid_vectors`, with `degree` neighbours per distinct vector.

    Stops when the fraction of edges replaced in a pass falls below `min_updates`, or after
    `max_passes`. Allow about one extra pass for each tenfold increase beyond a million rows.
    Shorter vectors are treated as zero-padded, other columns are ignored, and empty input gives
    an empty graph.
    """
    with scratch(df.sparkSession) as store:
        vectors = deduplicate_vectors(
            store(filter_valid_vectors(df, id_col, vector_col)), materialise
        )
        entry_bits = (vectors.count // NODES_PER_ENTRY).bit_length()
        coder = VectorEncoder(vectors.dimensions, entry_bits, seed)
        encoded_df = store(
            coder.encode(vectors.nodes).select("node", "code", "signatures")
        )

        graph = store(
            _merge_neighbour_lists(
                _generate_initial_candidates(encoded_df, vectors.count, coder, degree),
                degree,
            )
        )
        for _ in range(max_passes):
            local_join = partial(_local_join, coder, degree)
            candidates = _build_neighbourhoods(
                graph, encoded_df, degree, store
            ).mapInArrow(local_join, _NEIGHBOUR_LIST_SCHEMA)
            existing_df = graph.withColumn(
                "fresh", F.array_repeat(F.lit(False), F.size("fresh"))
            )
            graph = store(_merge_neighbour_lists(existing_df.union(candidates), degree))
            if _compute_update_rate(graph) < min_updates:
                break

        adjacency = _build_neighbourhoods(graph, encoded_df, degree, store).drop(
            "bars", "fresh"
        )
        sampled_node = F.min_by("node", F.xxhash64("node", "region")).alias("node")
        entry_points = coder.regions(encoded_df).groupBy("region").agg(sampled_node)
        return NeighbourGraph(
            vectors, materialise(adjacency), materialise(entry_points), coder
        )


def _top_k_per_group(
    group_ids: np.ndarray, nodes: np.ndarray, similarities: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top `k` distinct nodes, by group and most similar first.

    If a node is repeated within a group, its first entry is used. Ties are broken by a hash of the
    pair, so that the members of a dense cluster do not all select the same few neighbours.
    """
    pair_hashes = arrays.mix64(
        arrays.mix64(group_ids.astype(np.uint64)) + nodes.astype(np.uint64)
    )
    unique_idx = np.unique(pair_hashes, return_index=True)[1]
    ranked_idx = unique_idx[
        np.lexsort((-similarities[unique_idx], group_ids[unique_idx]))
    ]
    positions = np.arange(len(ranked_idx))
    group_starts = np.maximum.accumulate(
        positions * arrays.run_start_mask(group_ids[ranked_idx])
    )
    return ranked_idx[positions - group_starts < k]


def _build_neighbour_lists(
    nodes: np.ndarray,
    neighbours: np.ndarray,
    similarities: np.ndarray,
    degree: int,
    is_fresh: np.ndarray | bool = True,
) -> pa.RecordBatch:
    top_idx = _top_k_per_group(nodes, neighbours, similarities, degree)
    bounds = np.append(
        np.flatnonzero(arrays.run_start_mask(nodes[top_idx])), len(top_idx)
    )
    return pa.record_batch(
        {
            "node": nodes[top_idx[bounds[:-1]]],
            "neighbours": arrays.pack_lists(neighbours[top_idx], bounds),
            "similarities": arrays.pack_lists(similarities[top_idx], bounds),
            "fresh": arrays.pack_lists(
                np.broadcast_to(is_fresh, nodes.shape)[top_idx], bounds
            ),
        }
    )


def _generate_initial_candidates(
    encoded_df: DataFrame, n_nodes: int, coder: VectorEncoder, degree: int
) -> DataFrame:
    """Sort nodes into leaves by each signature, and find their nearest neighbours in each leaf."""

    def find_leaf_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaf in np.array_split(
                np.arange(len(batch)), math.ceil(len(batch) / LEAF_SIZE)
            ):
                nodes, first_idx = np.unique(
                    batch["node"].take(leaf), return_index=True
                )
                unit_vectors = coder.decode(batch["code"].take(leaf[first_idx]))
                similarities = unit_vectors @ unit_vectors.T
                np.fill_diagonal(similarities, -np.inf)
                k = min(degree, len(nodes) - 1)
                dst_idx = np.argpartition(-similarities, k, axis=1)[:, :k].ravel()
                src_idx = np.repeat(np.arange(len(nodes)), k)
                yield _build_neighbour_lists(
                    nodes[src_idx],
                    nodes[dst_idx],
                    similarities[src_idx, dst_idx],
                    degree,
                )

    sort_cols = ["number", "signature", F.xxhash64("node", "number")]
    n_partitions = SIGNATURES * n_nodes // (LEAF_SIZE * _LEAVES_PER_TASK) + 1
    return (
        encoded_df.select(
            "node", "code", F.posexplode("signatures").alias("number", "signature")
        )
        .repartitionByRange(n_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(find_leaf_neighbours, _NEIGHBOUR_LIST_SCHEMA)
    )


def _build_neighbourhoods(
    graph: DataFrame, encoded_df: DataFrame, degree: int, store: Store
) -> DataFrame:
    """Collect each `node` together with its neighbours and `degree` nearest reverse neighbours.

    Also returns the members' `codes`, their `bars` (the similarity thresholds that a new neighbour
    must exceed) and whether they are `fresh` in this neighbourhood.
    """
    edge = F.inline(F.arrays_zip("neighbours", "similarities", "fresh"))
    similarity_window = Window.partitionBy("node").orderBy(
        F.desc("similarity"), "member"
    )
    reverse_neighbours = (
        graph.select(
            F.col("node").alias("member"), edge.alias("node", "similarity", "fresh")
        )
        .withColumn("rank", F.row_number().over(similarity_window))
        .filter(F.col("rank") <= degree)
        .groupBy("node")
        .agg(
            F.collect_list("member").alias("reverse"),
            F.collect_list(F.when(F.col("fresh"), F.col("member"))).alias(
                "fresh_reverse"
            ),
        )
    )

    def union_arrays(*cols: Column | str) -> Column:
        return F.array_distinct(F.flatten(F.array_compact(F.array(*cols))))

    fresh_members = union_arrays(
        F.filter("neighbours", lambda _, i: F.col("fresh")[i]), "fresh_reverse"
    )
    nodes = store(
        encoded_df.join(graph, "node", "left")
        .join(reverse_neighbours, "node", "left")
        .select(
            "node",
            "code",
            F.coalesce(
                F.get("similarities", degree - 1), F.lit(-2).cast("double")
            ).alias("bar"),
            union_arrays(fresh_members, "neighbours", "reverse", F.array("node")).alias(
                "fresh_first"
            ),
            F.size(fresh_members).alias("n_fresh"),
        )
    )
    member = F.struct(
        F.col("member").alias("neighbours"),
        F.col("code").alias("codes"),
        F.col("bar").alias("bars"),
        (F.col("place") < F.col("n_fresh")).alias("fresh"),
    )
    return (
        nodes.select(
            "node", "n_fresh", F.posexplode("fresh_first").alias("place", "member")
        )
        .join(nodes.select(F.col("node").alias("member"), "code", "bar"), "member")
        .groupBy("node")
        .agg(F.collect_list(member).alias("all"))
        .select("node", "all.neighbours", "all.codes", "all.bars", "all.fresh")
    )


def _local_join(
    coder: VectorEncoder, degree: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each neighbourhood member, emit the other members that exceed its similarity threshold."""
    for batch in arrays.split_batches(
        batches, "neighbours", arrays.SLICE_SIZE // degree
    ):
        members, bounds = arrays.unpack_lists(batch["neighbours"])
        members = members.to_numpy()
        thresholds = batch["bars"].flatten().to_numpy()
        sizes = np.diff(bounds)[:, None]
        offsets = np.arange(sizes.max())
        is_valid = offsets < sizes
        member_idx = np.where(is_valid, bounds[:-1, None] + offsets, 0)
        is_valid &= members[member_idx] != batch["node"].to_numpy()[:, None]
        is_fresh = np.asarray(batch["fresh"].flatten())[member_idx]
        unit_vectors = coder.decode(batch["codes"].flatten())[member_idx]
        similarities = unit_vectors @ unit_vectors.transpose(0, 2, 1)
        is_candidate = (
            similarities
            > np.where(is_valid, thresholds[member_idx], np.inf)[:, :, None]
        )
        is_candidate &= is_valid[:, None, :] & (offsets[:, None] != offsets)
        is_candidate &= is_fresh[:, :, None] | is_fresh[:, None, :]
        row_idx, src_idx, dst_idx = np.nonzero(is_candidate)
        yield _build_neighbour_lists(
            members[member_idx[row_idx, src_idx]],
            members[member_idx[row_idx, dst_idx]],
            similarities[is_candidate],
            degree,
        )


def _merge_neighbour_lists(neighbour_lists: DataFrame, degree: int) -> DataFrame:
    """Merge any number of neighbour lists per node in a streaming pass over sorted partitions."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches(
                [*(previous.cast(batch.schema) for previous in pending), batch]
            )
            neighbours, bounds = arrays.unpack_lists(batch["neighbours"])
            nodes = np.repeat(batch["node"].to_numpy(), np.diff(bounds))
            similarities = batch["similarities"].flatten().to_numpy()
            is_fresh = np.asarray(batch["fresh"].flatten())
            merged = _build_neighbour_lists(
                nodes, neighbours.to_numpy(), similarities, degree, is_fresh
            )
            pending = [merged[-1:]]
            yield merged[:-1]
        yield from pending

    # Sort existing neighbours first, so that a rediscovered neighbour is not marked fresh again.
    sorted_df = neighbour_lists.repartition("node").sortWithinPartitions(
        "node", F.col("fresh")[0]
    )
    return sorted_df.mapInArrow(merge_partition, _NEIGHBOUR_LIST_SCHEMA)


def _compute_update_rate(graph: DataFrame) -> float:
    edges = graph.select(F.explode("fresh").alias("fresh"))
    return edges.select(F.avg(F.col("fresh").cast("int"))).first()[0] or 0.0
