"""Find repeated word n-grams (seeds) and the first occurrence of each.

Occurrences are packed into `parcels` and shuffled by seed, then by document. Within a block, a
seed's earliest occurrence is the leader and carries the partial count; the rest are followers.
Only leaders are held in memory together, while followers are streamed, so even a hot seed needs
just one in-memory record per block.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pointmill.llm import arrays, parcels
from pointmill.llm.alignment import find_inner_periods
from pointmill.llm.scratch import Store
from pointmill.llm.words import TokenizedTexts, hash_runs
from pointmill.session import get_shuffle_partitions

_POSITION_FIELDS = [
    ("id", "i8"),
    ("start", "i4"),
    ("is_inner", "?"),
    ("may_probe", "?"),
]
_OCCURRENCE_DTYPE = np.dtype([("seed", "u8"), ("count", "i4"), *_POSITION_FIELDS])
REPEAT_DTYPE = np.dtype(
    [("source_id", "i8"), ("count", "i8"), ("source_start", "i4"), *_POSITION_FIELDS]
)

# Seeds are shuffled in this many sequential parts, so only one part is on disk at a time.
_NUM_PARTS = 2
_BUCKETS_PER_TASK = 4
_WORDS_PER_PARCEL = 128
_LEADS, _FOLLOWERS = 0, 1


def find_repeated_seeds(
    texts: DataFrame, n_words: int, seed_words: int, stride: int, store: Store
) -> DataFrame:
    """Return parcels of `REPEAT_DTYPE` records for `texts`, bucketed by document `id`.

    Each record holds one occurrence of a seed, the seed's first occurrence as its source, and the
    `count` of non-inner occurrences. Occurrences in the source document are included only when a
    later document could have multiple candidate matches.

    The inner periods of a periodic run all match identically, so the run is looked up by its two
    ends. It may probe with those ends and with one period every `stride` words.
    """
    # Extra buckets balance the load across tasks, but each bucket sends a parcel to every other.
    n_tasks = get_shuffle_partitions(texts.sparkSession)
    balanced_buckets = min(
        _BUCKETS_PER_TASK * n_tasks, math.isqrt(n_words // _WORDS_PER_PARCEL)
    )
    buckets = max(
        n_words // (_NUM_PARTS * parcels.BLOCK_RECORDS), balanced_buckets, n_tasks
    )
    repeats = []
    for part in range(_NUM_PARTS):
        partitioner = partial(_partition_by_seed, seed_words, stride, part, buckets)
        shuffled = parcels.shuffle_and_sort(
            texts.select("id", "text").mapInArrow(partitioner, parcels.PARCEL_SCHEMA)
        )
        repeats.append(
            store(
                shuffled.mapInArrow(
                    partial(_partition_by_document, buckets), parcels.PARCEL_SCHEMA
                )
            )
        )
    return reduce(DataFrame.union, repeats)


def seed_keys(repeats: np.ndarray) -> np.ndarray:
    """Return a 64-bit key for each record's seed, derived from the seed's first occurrence."""
    doc_hashes = arrays.mix64(repeats["source_id"].astype(np.uint64))
    return (doc_hashes + repeats["source_start"].astype(np.uint64)).view(np.int64)


def _assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition hashes into buckets, preserving sort order."""
    return (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def _extract_occurrences(
    seed_words: int, stride: int, part: int, batch: pa.RecordBatch
) -> np.ndarray:
    words = TokenizedTexts(batch["text"], fold_case=True)
    n_seeds = np.maximum(words.counts - seed_words + 1, 0)
    positions = arrays.concat_ranges(words.bounds[:-1], n_seeds)
    starts = arrays.concat_ranges(0, n_seeds)
    seeds = hash_runs(words.hashes(), seed_words)[positions]
    part_idx = np.flatnonzero(seeds.astype(np.uint8) % _NUM_PARTS == part)
    starts = starts[part_idx]
    periods = find_inner_periods(positions, seeds, stride // 3)[part_idx]
    occurrences = np.empty(len(part_idx), _OCCURRENCE_DTYPE)
    occurrences["seed"], occurrences["start"] = seeds[part_idx], starts
    occurrences["id"] = np.repeat(batch["id"].to_numpy(), n_seeds)[part_idx]
    occurrences["count"], occurrences["is_inner"] = periods == 0, periods > 0
    occurrences["may_probe"] = (periods == 0) | (starts % stride < periods)
    return occurrences


def _group_occurrences(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group occurrences by seed, choosing the earliest in each group as its leader.

    Returns the leader indices, group counts, follower indices and each follower's group index,
    all ordered by seed.
    """
    seeds = occurrences["seed"].copy()
    order = arrays.stable_argsort(seeds)
    is_group_start = arrays.run_start_mask(seeds[order])
    leaders = is_group_start.nonzero()[0]
    follower_pos = (~is_group_start).nonzero()[0]
    leaders = order[leaders]
    followers = order[follower_pos]
    group_idx = follower_pos - np.arange(1, len(follower_pos) + 1)
    counts = occurrences["count"].astype(np.int64)
    counts, follower_counts = counts[leaders], counts[followers]
    np.add.at(counts, group_idx, follower_counts)

    # Swap each leader with its earliest follower if that sorts first by (is_inner, id, start).
    candidates = np.arange(len(followers))
    precedes_leader = np.zeros(len(followers), bool)
    for name in ("is_inner", "id", "start"):
        column = occurrences[name].copy()
        groups = group_idx[candidates]
        values = column[followers[candidates]]
        leader_values = column[leaders[groups]]
        remaining = (precedes_leader | (values <= leader_values)).nonzero()[0]
        if (precedes_leader := precedes_leader | (values < leader_values)).any():
            is_group_start = arrays.run_start_mask(groups[remaining])
            values = values[remaining]
            group_min = np.minimum.reduceat(values, is_group_start.nonzero()[0])
            remaining = remaining[values == group_min[is_group_start.cumsum() - 1]]
        candidates = candidates[remaining]
        precedes_leader = precedes_leader[remaining]
    candidates = candidates[precedes_leader]
    leaders[group_idx[candidates]], followers[candidates] = (
        followers[candidates],
        leaders[group_idx[candidates]],
    )
    return leaders, counts, followers, group_idx


def _partition_by_seed(
    seed_words: int,
    stride: int,
    part: int,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    extract = partial(_extract_occurrences, seed_words, stride, part)
    for block in parcels.iter_blocks(
        map(extract, arrays.split_batches(batches, "text"))
    ):
        leaders, counts, followers, _ = _group_occurrences(block)
        leaders = block.take(leaders)
        leaders["count"] = counts
        for phase, records in ((_LEADS, leaders), (_FOLLOWERS, block.take(followers))):
            yield parcels.pack(
                records, _assign_buckets(records["seed"], buckets), phase
            )


def _partition_by_document(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in parcels.iter_blocks(_repeats(batches)):
        bucket_ids = _assign_buckets(
            arrays.mix64(block["id"].astype(np.uint64)), buckets
        )
        order = arrays.stable_argsort(bucket_ids)
        yield parcels.pack(block.take(order), bucket_ids[order])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for phase, chunks in parcels.unpack(batches, _OCCURRENCE_DTYPE):
        if phase == _LEADS:
            occurrences = parcels.concat_records(chunks)
            leaders, counts, followers, group_idx = _group_occurrences(occurrences)
            frequent = (counts > 2).nonzero()[0]
            block = occurrences.take(np.append(leaders[frequent], followers))
            group_idx = np.append(frequent, group_idx)
            yield _build_repeat_records(
                block, occurrences.take(leaders[group_idx]), counts[group_idx]
            )
            continue
        seeds = occurrences["seed"][leaders]
        for block in parcels.iter_blocks(chunks):
            group_idx = seeds.searchsorted(block["seed"])
            yield _build_repeat_records(
                block, occurrences.take(leaders[group_idx]), counts[group_idx]
            )


def _build_repeat_records(
    occurrences: np.ndarray, sources: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    repeats = np.empty(len(occurrences), REPEAT_DTYPE)
    repeats["source_id"], repeats["source_start"] = sources["id"], sources["start"]
    repeats["count"] = counts
    for name, _ in _POSITION_FIELDS:
        repeats[name] = occurrences[name]
    return repeats.compress((repeats["id"] > repeats["source_id"]) | (counts > 2))
