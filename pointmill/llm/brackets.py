"""Join on pairs of frequent seeds, so that texts sharing only one of them are never matched.

A bracket is a pair of seeds about one passage length apart. Every word between a passage's first
and last seed is covered by a bracket that also occurs in the source. A frequent line is too short
to contain a bracket, and a bracket that extends beyond a frequent passage is as rare as the
combination of its two seeds.

Seeds that were adjacent at first occurrence have consecutive keys (`seeds.seed_keys`), so they are
grouped into bitmaps. A bitmap records which seeds of one `block` of keys occur in a text: the
block's seed `i` is at word `base + i` if bit `i` of `seeds` is set. A pair of bitmaps represents
all brackets between them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.llm import arrays

BRACKET_SCHEMA = (
    "id long, key long, near_base int, near_seeds long, far_base int, far_seeds long"
)

_ENDS = ("near", "far")
_BLOCK_SIZE = 32
_BITMAP_BATCH_SIZE = 2048
_BITMAP_DTYPE = np.dtype(
    [(name, "i8") for name in ("block", "base", "seeds", "first", "last", "lead")]
)


def between(
    seeds: np.ndarray,
    ids: np.ndarray,
    positions: np.ndarray,
    mask: np.ndarray,
    distances: range,
) -> Iterator[pa.RecordBatch]:
    """Yield `BRACKET_SCHEMA` batches for seed pairs that span a position set in `mask`.

    Seeds are paired when their distance is in `distances`. `seeds` holds `seed` and `start` records
    from the documents in `ids`. `positions` must be ascending, with gaps large enough that no
    bracket spans two documents.
    """
    bitmaps = _build_seed_bitmaps(seeds["seed"], positions)
    prefix_sums = arrays.lengths_to_bounds(mask)
    bases = bitmaps["base"] + (seeds["start"] - positions)[bitmaps["lead"]]
    far_starts = np.searchsorted(
        bitmaps["first"], bitmaps["first"] + distances.start - _BLOCK_SIZE, "right"
    )
    counts = (
        np.searchsorted(bitmaps["first"], bitmaps["last"] + distances.stop) - far_starts
    )
    blocks = bitmaps["block"].astype(np.uint64)
    for offset in range(0, len(bitmaps), _BITMAP_BATCH_SIZE):
        batch_slice = slice(offset, offset + _BITMAP_BATCH_SIZE)
        near = offset + arrays.segment_ids(
            arrays.lengths_to_bounds(counts[batch_slice])
        )
        far = arrays.concat_ranges(far_starts[batch_slice], counts[batch_slice])
        first = bitmaps["first"][near]
        last = bitmaps["last"][far]
        is_valid = (last - first >= distances.start) & (
            prefix_sums[last + 1] > prefix_sums[first]
        )
        near, far = near[is_valid], far[is_valid]
        yield pa.record_batch(
            {
                "id": ids[bitmaps["lead"][near]],
                "key": (arrays.mix64(blocks[near]) + blocks[far]).view(np.int64),
                "near_base": bases[near].astype(np.int32),
                "near_seeds": bitmaps["seeds"][near],
                "far_base": bases[far].astype(np.int32),
                "far_seeds": bitmaps["seeds"][far],
            }
        )


def _build_seed_bitmaps(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Build bitmaps sorted by the position of their `first` seed, whose input index is `lead`."""
    blocks, bits = np.divmod(keys, _BLOCK_SIZE)
    bases = positions - bits
    order = np.lexsort((blocks, bases))
    is_run_start = arrays.run_start_mask(bases[order], blocks[order])
    first_idx = order[is_run_start]
    last_idx = order[np.roll(is_run_start, -1)]
    bitmaps = np.empty(len(first_idx), _BITMAP_DTYPE)
    bitmaps["block"], bitmaps["base"], bitmaps["lead"] = (
        blocks[first_idx],
        bases[first_idx],
        first_idx,
    )
    bitmaps["first"], bitmaps["last"] = positions[first_idx], positions[last_idx]
    bitmaps["seeds"] = np.bitwise_or.reduceat(
        1 << bits[order], np.flatnonzero(is_run_start)
    )
    return bitmaps.take(np.argsort(first_idx))


def matches(probes: DataFrame, partners: DataFrame) -> DataFrame:
    """Return the bitmap `matches` for each key that a document shares with an earlier source.

    Non-key columns of `partners` are prefixed with `source_`. Repetitive text has the same key at
    many positions, so each document pair is joined once per key, and the near and far bitmaps are
    matched separately.
    """
    joined = (
        _group_by_key(probes, "")
        .join(_group_by_key(partners, "source_"), "key")
        .filter("source_id < id")
    )
    joined = joined.select(
        "id", "source_id", *(_intersect_seed_bitmaps(end).alias(end) for end in _ENDS)
    )
    return joined.filter("size(near) > 0 AND size(far) > 0").withColumn(
        "matches", F.concat(*_ENDS)
    )


def _group_by_key(brackets: DataFrame, prefix: str) -> DataFrame:
    def collect_bitmaps(end: str) -> Column:
        fields = (
            F.col(f"{prefix}{end}_{name}").alias(name) for name in ("base", "seeds")
        )
        return F.collect_set(F.struct(*fields)).alias(prefix + end)

    return brackets.groupBy(f"{prefix}id", "key").agg(*map(collect_bitmaps, _ENDS))


def _intersect_seed_bitmaps(end: str) -> Column:
    """Return the bases and shared `seeds` of each intersecting bitmap pair at this bracket end."""

    def intersect(probe: Column, source: Column) -> Column:
        shared_seeds = probe["seeds"].bitwiseAND(source["seeds"])
        start = probe["base"].alias("start")
        source_start = source["base"].alias("source_start")
        match = F.struct(start, "source_id", source_start, shared_seeds.alias("seeds"))
        return F.when(shared_seeds != 0, match)

    pairs = F.transform(
        end, lambda probe: F.transform(f"source_{end}", lambda x: intersect(probe, x))
    )
    return F.array_compact(F.flatten(pairs))


def find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and the offset from its base for each set bit."""
    bits = np.unpackbits(bitmaps.astype("<u4").view(np.uint8), bitorder="little")
    return np.divmod(np.flatnonzero(bits), _BLOCK_SIZE)
