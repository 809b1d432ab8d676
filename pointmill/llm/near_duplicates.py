"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents become candidates when their min-max signatures share an LSH band, and every edge is
verified against the full shingle sets. Duplicate clusters are never expanded into all their pairs:

1. Identical shingle sets are deduplicated.
2. Each candidate is compared with the most central document that it shares a bucket with. This
   resolves most of a near-duplicate cluster with one comparison per member.
3. In buckets that still span several components, the members outside the largest component are
   compared with all others.

Comparisons run in tiles, each a pair of bounded blocks of documents grouped by centre. A document
is sent to a tile once, regardless of how many candidate pairs and shared bands it has there, and
only edges that merge two components are emitted. The result equals the connected components of all
verified candidate pairs; bucket sizes are not capped.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.llm import arrays
from pointmill.llm.components import connected_components
from pointmill.llm.frames import MAX_BROADCAST_BYTES, hash_struct, deduplicate_by_id
from pointmill.llm.minmax_hash import MinMaxHash, compute_shingle_sets
from pointmill.llm.scratch import Store, scratch
from pointmill.llm.tiles import TILE_KEY, tile_columns
from pointmill.operators.skew import broadcast_if_small
from pointmill.workspace import materialise

_SKETCH_SCHEMA = "node long, n_shingles long, set_key binary, buckets array<long>"

# Shorter documents count as this many shingles, which also bounds the documents per block.
_MIN_LOAD = 512


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    hashing: MinMaxHash = MinMaxHash(),
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least `threshold`.

    Returns each row's integer id, `n_shingles`, `component_id` (the smallest id in its component)
    and `kept` (whether that is the row's own id). Other input columns are ignored. Shingles are
    compared by their 64-bit hashes, and long texts are not truncated.

    Null texts and texts without words never match. Rows with a null id never match either; they
    get a null component and are kept. Rows that share an id are treated as one document with the
    edges of all their texts. Empty input gives an empty result.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text")
    )
    with scratch(docs.sparkSession) as store:
        sketches = store(
            texts.mapInArrow(
                partial(_compute_sketches, shingle_words, hashing), _SKETCH_SCHEMA
            )
        )
        distinct_sketches, duplicate_edges = _deduplicate_shingle_sets(sketches, store)
        candidates = _with_centres(_find_candidates(distinct_sketches, store), store)
        shingles = arrays.sliced_udf(
            partial(_pack_shingle_sets, shingle_words), "binary"
        )("text")
        shingle_sets = store(
            texts.join(broadcast_if_small(candidates, MAX_BROADCAST_BYTES), "node")
            .dropDuplicates(["node", "text"])
            .select("node", "shared", shingles.alias("shingles"))
        )

        star_tiles = _build_star_tiles(candidates, block_shingles, store)
        star_components = connected_components(
            _verify_candidates(star_tiles, shingle_sets, threshold), store
        )
        unresolved_tiles = _build_unresolved_tiles(
            candidates, star_components, block_shingles, store
        )
        remaining_edges = _verify_candidates(unresolved_tiles, shingle_sets, threshold)
        components = connected_components(
            duplicate_edges.union(star_components).union(remaining_edges), store
        )

        component = F.coalesce("component", "node")
        return materialise(
            sketches.join(components, "node", "left").select(
                F.col("node").alias(id_col),
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("node")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by `find_near_duplicates`.

    The row with the smallest id is kept, with ties going to the text that sorts last. All rows with
    a null id are kept. Texts are grouped only for ids that occur more than once.
    """
    clusters = find_near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    id_counts = clusters.groupBy(F.col(id_col).alias("id"), "kept").count()
    affected_ids = materialise(
        id_counts.filter("id IS NOT NULL AND (NOT kept OR count > 1)")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids, MAX_BROADCAST_BYTES)
        return docs.join(ids, docs[id_col] == ids["id"], how)

    unaffected_docs = filter_by_ids(affected_ids, "left_anti")
    repeated_ids = affected_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unaffected_docs
    repeated_id_docs = filter_by_ids(repeated_ids, "left_semi")
    return unaffected_docs.union(
        deduplicate_by_id(
            repeated_id_docs, id_col, text_col, hash_struct(F.struct("*"))
        )
    )


def _compute_sketches(
    shingle_words: int, hashing: MinMaxHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        shingles, bounds = compute_shingle_sets(batch["text"], shingle_words)
        key_halves = [
            arrays.segment_sums(hashes, bounds, np.uint64)
            for hashes in (shingles, arrays.mix64(shingles))
        ]
        set_keys = np.column_stack(key_halves)
        buckets = hashing.buckets(hashing.signatures(shingles, bounds))
        yield pa.record_batch(
            {
                "node": batch["node"],
                "n_shingles": np.diff(bounds),
                "set_key": arrays.pack_bytes(set_keys, arrays.row_bounds(set_keys)),
                "buckets": arrays.pack_lists(
                    buckets.ravel(), arrays.row_bounds(buckets)
                ),
            }
        )


def _pack_shingle_sets(shingle_words: int, texts: pa.Array) -> pa.Array:
    return arrays.pack_bytes(*compute_shingle_sets(texts, shingle_words))


def _deduplicate_shingle_sets(
    sketches: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct set, keyed by its smallest id, and edges from its other ids."""
    valid_sketches = sketches.filter(
        F.col("node").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct_sketches = store(
        valid_sketches.groupBy("set_key").agg(
            F.min("node").alias("node"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("buckets").alias("buckets"),
        )
    )
    canonical_ids = distinct_sketches.select("set_key", F.col("node").alias("original"))
    duplicates = valid_sketches.join(canonical_ids, "set_key").filter(
        F.col("node") != F.col("original")
    )
    return distinct_sketches, duplicates.select("node", "original")


def _find_candidates(distinct_sketches: DataFrame, store: Store) -> DataFrame:
    """Find the sets with `shared` buckets. `centrality` is the total size of those buckets."""
    entries = distinct_sketches.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = store(entries.groupBy("bucket").count().filter(F.col("count") > 1))
    return store(
        entries.join(broadcast_if_small(shared_buckets, MAX_BROADCAST_BYTES), "bucket")
        .groupBy("node")
        .agg(
            F.greatest(F.max("n_shingles"), F.lit(_MIN_LOAD)).alias("load"),
            F.sum("count").alias("centrality"),
            F.collect_list("bucket").alias("shared"),
        )
    )


def _with_centres(candidates: DataFrame, store: Store) -> DataFrame:
    """Add `centre`, the most central document in any of a document's buckets (possibly itself)."""
    entries = candidates.select(
        "node", "load", "centrality", F.explode("shared").alias("bucket")
    )
    most_central = F.max(F.struct("centrality", "node")).alias("centre")
    return store(
        entries.join(store(entries.groupBy("bucket").agg(most_central)), "bucket")
        .groupBy("node", "load")
        .agg(
            F.max("centre")["node"].alias("centre"),
            F.collect_list("bucket").alias("shared"),
        )
    )


def _assign_blocks(
    members: DataFrame, group_key: Column, block_shingles: int, store: Store
) -> DataFrame:
    """Add `block` by hash-partitioning each group into as many blocks as its load requires."""
    members = members.withColumn("group", group_key)
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum("load") / block_shingles).alias("lanes")
    )
    block = F.xxhash64("group", F.pmod(F.xxhash64("node"), F.col("lanes")))
    return store(members.join(store(block_counts), "group").withColumn("block", block))


def _build_star_tiles(
    candidates: DataFrame, block_shingles: int, store: Store
) -> DataFrame:
    """Build tiles with a centre on the left and a block of its documents on the right."""
    non_centres = candidates.filter(F.col("node") != F.col("centre")).drop("shared")
    sides = F.posexplode(F.array("centre", "node")).alias("side", "node")
    return (
        _assign_blocks(non_centres, F.col("centre"), block_shingles, store)
        .select(*(F.col("block").alias(name) for name in TILE_KEY), sides)
        .distinct()
        .withColumns({"on_left": F.col("side") == 0, "on_right": F.col("side") == 1})
        .withColumn("component", F.col("node"))
    )


def _build_unresolved_tiles(
    candidates: DataFrame, star_components: DataFrame, block_shingles: int, store: Store
) -> DataFrame:
    """Build tiles covering all document pairs in the same bucket but different components."""
    labelled_df = candidates.join(star_components, "node", "left").withColumns(
        {
            "linked": F.col("component").isNotNull(),
            "component": F.coalesce("component", "node"),
        }
    )
    members = _assign_blocks(
        labelled_df, F.struct("centre", "linked"), block_shingles, store
    )
    entries = members.select(
        "node", "component", "block", F.explode("shared").alias("bucket")
    )
    largest_components = store(
        entries.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("core"),
            F.count("*").alias("components"),
        )
        .filter(F.col("components") > 1)
    )
    in_core = F.col("component") == F.col("core.component")
    entries = store(
        entries.join(largest_components, "bucket").withColumn("in_core", in_core)
    )

    # Pair a bucket's core (largest component) with non-core blocks, and the rest with all blocks.
    core_join_key = F.explode(F.array(F.lit(False), ~F.col("in_core"))).alias("in_core")
    blocks = store(
        entries.select(
            "bucket", F.col("block").alias("other"), core_join_key
        ).distinct()
    )
    return (
        entries.join(blocks, ["bucket", "in_core"])
        .select("node", "component", *tile_columns(F.col("block"), F.col("other")))
        .distinct()
    )


def _verify_candidates(
    tiles: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, Fraction(threshold).limit_denominator(1_000_000))

    members = tiles.select(*TILE_KEY, "node", "component", "on_left", "on_right").join(
        shingle_sets, "node"
    )
    return members.groupBy(TILE_KEY).applyInArrow(link_tile, "node long, other long")


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Merge the components of left-right candidate pairs that meet the Jaccard `threshold`."""
    bucket_ids, bucket_bounds = arrays.unpack_lists(tile["shared"].combine_chunks())
    shingle_bytes, byte_bounds = arrays.unpack_bytes(tile["shingles"].combine_chunks())
    buckets = _ShingleSetIndex(bucket_ids.to_numpy(), bucket_bounds)
    shingles = _ShingleSetIndex(shingle_bytes.view(np.uint64), byte_bounds // 8)
    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()
    right_rows = np.flatnonzero(tile["on_right"].to_numpy())
    for left_row in np.flatnonzero(tile["on_left"].to_numpy()):
        candidates = right_rows[components[right_rows] != components[left_row]]
        candidates = candidates[buckets.common(left_row, candidates) > 0]
        intersection = shingles.common(left_row, candidates)
        union = shingles.sizes[left_row] + shingles.sizes[candidates] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        components[np.isin(components, components[matches])] = components[left_row]
        right_rows = right_rows[right_rows != left_row]
    edges = np.unique(
        np.column_stack([initial_components, components])[
            initial_components != components
        ],
        axis=0,
    )
    return pa.table({"node": edges[:, 0], "other": edges[:, 1]})


class _ShingleSetIndex:
    """Sets of hashes, dictionary-encoded for vectorised one-to-many intersection."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray) -> None:
        unique_values, self._elements = np.unique(values, return_inverse=True)
        self._marked = np.zeros(len(unique_values), bool)
        self._bounds = bounds
        self.sizes = np.diff(bounds)

    def common(self, set_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of set `set_idx` with each set in `candidates`."""
        elements = self._elements[self._bounds[set_idx] : self._bounds[set_idx + 1]]
        candidate_elements = self._elements[
            arrays.concat_ranges(self._bounds[candidates], self.sizes[candidates])
        ]
        self._marked[elements] = True
        counts = arrays.segment_sums(
            self._marked[candidate_elements],
            arrays.lengths_to_bounds(self.sizes[candidates]),
        )
        self._marked[elements] = False
        return counts
