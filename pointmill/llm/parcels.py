"""Pack many small records into a few compressed rows (parcels) to reduce shuffle size.

Storing one row per word takes several times the size of the text itself. Instead, a parcel holds
all records for one bucket from one block of a task's output, and Spark shuffles parcels by bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pointmill.llm import arrays

PARCEL_SCHEMA = "bucket long, turn int, size int, records binary"

# Approximate number of records a task processes at a time.
BLOCK_RECORDS = 1 << 19


def iter_blocks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine record arrays into non-empty blocks of roughly `BLOCK_RECORDS` records."""
    buffer, num_records = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_records += len(chunk)
        if num_records >= BLOCK_RECORDS:
            yield concat_records(buffer)
            buffer, num_records = [], 0
    if num_records:
        yield concat_records(buffer)


def concat_records(chunks: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate one or more record arrays."""
    chunks = list(chunks)
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


def pack(records: np.ndarray, buckets: np.ndarray, turn: int = 0) -> pa.RecordBatch:
    """Compress records into one parcel per run of equal values in `buckets`.

    `turn` is the sort key that orders a bucket's parcels after the shuffle.
    """
    run_starts = np.flatnonzero(arrays.run_start_mask(buckets))
    offsets = np.append(run_starts, len(records))
    codec = pa.Codec("zstd", 1)
    # Grouping bytes by their position in the record compresses far better than row-major order.
    byte_planes = records.view(np.uint8).reshape(-1, records.itemsize).T
    payloads = [
        codec.compress(byte_planes[:, a:b].ravel(), asbytes=True)
        for a, b in pairwise(offsets)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[run_starts].astype(np.int64),
            "turn": np.full(len(run_starts), turn, np.int32),
            "size": np.diff(offsets).astype(np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def filter_records(
    parcels_df: DataFrame, dtype: np.dtype, predicate: Callable[..., np.ndarray]
) -> DataFrame:
    """Repack the records matching `predicate`, keeping their buckets and resetting `turn` to 0."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "records"):
            records = concat_records(
                chunk for _, chunks in unpack([batch], dtype) for chunk in chunks
            )
            buckets = np.repeat(batch["bucket"], batch["size"])
            mask = predicate(records)
            yield pack(records.compress(mask), buckets[mask])

    return parcels_df.mapInArrow(filter_batches, PARCEL_SCHEMA)


def shuffle_and_sort(parcels_df: DataFrame) -> DataFrame:
    """Repartition by `bucket` and sort each partition by `(bucket, turn)`, as `unpack` requires."""
    return parcels_df.repartition("bucket").sortWithinPartitions("bucket", "turn")


def unpack(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield `turn` and the lazily decompressed record arrays for each `(bucket, turn)` group."""
    codec = pa.Codec("zstd")

    def decompress_records(num_records: int, payload: bytes) -> np.ndarray:
        byte_planes = np.frombuffer(
            codec.decompress(payload, num_records * dtype.itemsize), np.uint8
        )
        return byte_planes.reshape(-1, num_records).T.ravel().view(dtype)

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (_, turn), group in groupby(rows, itemgetter(0, 1)):
        yield turn, (decompress_records(*row[2:]) for row in group)
