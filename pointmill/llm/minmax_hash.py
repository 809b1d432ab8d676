"""Shingle sets of texts, and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation two sets have the same minimum with probability equal to their Jaccard
similarity, and the same holds for the maximum. Keeping both halves the permutations needed for a
signature of a given length. The two events are negatively correlated, which lowers the variance.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pointmill.llm.arrays import (
    lengths_to_bounds,
    mix64,
    segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from pointmill.llm.words import TokenizedTexts, hash_runs


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with their bounds.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words produces a single
    shingle, and a text with no words produces none.
    """
    words = TokenizedTexts(texts, fold_case=True)
    # Zero-pad each text so that a short text's shingle cannot extend into the next text.
    padded_bounds = lengths_to_bounds(words.counts + shingle_words - 1)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = hash_runs(padded, shingle_words)[
        concat_ranges(padded_bounds[:-1], counts)
    ]

    bounds = lengths_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles, segment_ids(bounds))
    return shingles[distinct_mask], lengths_to_bounds(
        segment_sums(distinct_mask, bounds)
    )


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hashing with `bands` LSH bands, each holding a few permutations' minima and maxima.

    With the defaults, the probability that two sets share no band is 5e-6 at Jaccard similarity
    0.8 and 6e-9 at 0.85. Lower thresholds need more bands, or smaller ones.
    """

    bands: int = 40
    permutations_per_band: int = 3
    seed: int = 0

    @property
    def length(self) -> int:
        """The number of values in a signature."""
        return 2 * self.bands * self.permutations_per_band

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one row per set with each permutation's min and max, or zeros for an empty set."""
        rng = np.random.default_rng(self.seed)
        odd_factors = rng.integers(0, 1 << 32, self.length // 2, np.uint32) | np.uint32(
            1
        )
        non_empty = np.diff(bounds) > 0
        values = shingles.astype(np.uint32)
        starts = bounds[:-1][non_empty]
        extrema = []
        for factor in odd_factors:
            permuted = values * factor
            extrema.append(np.minimum.reduceat(permuted, starts))
            extrema.append(np.maximum.reduceat(permuted, starts))
        signatures = np.zeros((len(non_empty), self.length), np.uint32)
        signatures[non_empty] = np.transpose(extrema)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per signature, hashing each band with its index."""
        bands = signatures.reshape(len(signatures), self.bands, -1)
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for values in np.moveaxis(bands, 2, 0):
            buckets = mix64(buckets + values)
        return buckets.view(np.int64)
