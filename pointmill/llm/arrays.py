"""NumPy and Arrow helpers for the work inside tasks.

Many short sequences are held as one flat array and its `bounds`: sequence `i` is
`values[bounds[i] : bounds[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pointmill.llm.workers import prepare_workers, settle_worker

# Working arrays are tens of times larger than their input, so tasks take it in slices.
SLICE_SIZE = 1 << 19

# Fewer keys than this are not worth packing for a sort.
_SMALL_SORT_THRESHOLD = 400


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of sequences of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of the sequence that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start .. start + length - 1`, one after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sum of each sequence; 0 for an empty one."""
    totals = np.zeros(len(bounds) - 1, dtype)
    filled = np.diff(bounds) > 0
    totals[filled] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][filled], dtype=dtype
    )
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column. The first row does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def find_consecutive_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last places of the runs in which each value is one more than the one before."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] - values[:-1] != 1
    bounds = is_bound.nonzero()[0]
    return bounds[:-1], bounds[1:] - 1


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The stable order of unsigned 64-bit keys.

    Sorting values is several times faster than sorting places, so each key's leading bits are
    sorted with its place packed behind them.
    """
    if len(keys) < _SMALL_SORT_THRESHOLD:
        return keys.argsort(kind="stable")
    bits = len(keys).bit_length()
    lost = max(int(keys.max()).bit_length() + bits - 64, 0)
    packed = keys >> np.uint64(lost)
    packed <<= np.uint64(bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64)
    order &= (1 << bits) - 1
    if lost and ((nearly := keys[order])[1:] < nearly[:-1]).any():
        return order[nearly.argsort(kind="stable")]
    return order


def argsort_by_columns(*columns: np.ndarray) -> np.ndarray:
    """The stable order of rows by columns of signed integers, of which the first counts most."""
    order = np.arange(len(columns[0]))
    if not len(order):
        return order
    keys, used = np.zeros(len(order), np.uint64), 0
    for column in reversed(columns):
        values = column.astype(np.int64)
        values = (values - values.min()).view(np.uint64)
        width = int(values.max()).bit_length()
        if used and used + width + len(order).bit_length() > 64:
            order = order[stable_argsort(keys[order])]
            keys = np.zeros_like(keys)
            used = 0
        keys |= values << np.uint64(used)
        used += width
    return order[stable_argsort(keys[order])]


def unpack_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and their bounds. Null counts as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column that holds the memory of each sequence."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    data = pa.py_buffer(np.ascontiguousarray(values).ravel())
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of a list column and their bounds. Null counts as empty."""
    return lists.flatten(), lengths_to_bounds(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def pack_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A list column with one list per sequence."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def row_bounds(matrix: np.ndarray) -> np.ndarray:
    """The bounds of a matrix's rows in its flattened form."""
    return np.arange(len(matrix) + 1) * matrix.shape[1]


def iter_slices(column: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Cut a column into runs of whole rows with about `size` bytes or list elements each."""
    settle_worker()
    measure = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    starts = lengths_to_bounds(measure(column).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(run_start_mask(starts // size)).tolist()
    return map(slice, cuts, [*cuts[1:], len(column)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that are small in the named column."""
    return (
        batch[part] for batch in batches for part in iter_slices(batch[column], size)
    )


def sliced_udf(
    compute: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """A column function that calls `compute` on slices which are small in the first argument."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for part in iter_slices(columns[0]):
                yield compute(*(column[part] for column in columns))

    prepare_workers(SparkSession.active())
    return F.arrow_udf(apply, return_type)
