"""Vectorised tokenization of texts, and hashing of words and n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pointmill.llm.arrays import (
    lengths_to_bounds,
    mix64,
    concat_ranges,
    segment_sums,
    unpack_bytes,
)

# An odd hash multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_CHUNK_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class TokenizedTexts:
    """A column of texts split into words on ASCII whitespace.

    `data` holds the UTF-8 bytes of all texts, each followed by a newline, and `text_bounds` holds
    their offsets. Word `i` is `data[starts[i] : ends[i]]`, and `bounds` groups the words by text. A
    null text has no words. If `fold_case` is set, ASCII letters are lowercased.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        texts = texts.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(texts, "", "\n")
        self.data, self.text_bounds = unpack_bytes(
            pc.ascii_lower(terminated) if fold_case else terminated
        )
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, processed in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunk_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = chunk_view[starts] & _CHUNK_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_chunk_counts)
    offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        chunk_view[starts[span_indices] + offsets]
        & _CHUNK_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    chunk_hashes = mix64(chunks + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += segment_sums(
        chunk_hashes, lengths_to_bounds(extra_chunk_counts), np.uint64
    )
    return mix64(hashes)


def hash_runs(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of `ngram_size` consecutive hashes, indexed by start position."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)
