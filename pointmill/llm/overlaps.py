"""Match a text's seeds (word n-gram hashes) against many sources and compare the gaps between."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from pointmill.llm import arrays
from pointmill.llm.words import GOLDEN_RATIO_64, hash_runs

# Bounds the size of intermediate arrays, since a source can match every seed of a repetitive text.
_SEED_BATCH_SIZE = 1 << 20
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def batch_sources(max_matches: np.ndarray) -> Iterator[slice]:
    """Slice the sources into batches, given the maximum number of seeds that each can match."""
    batch_starts = (
        arrays.run_start_mask(max_matches.cumsum() // _SEED_BATCH_SIZE)
        .nonzero()[0]
        .tolist()
    )
    return (slice(*bounds) for bounds in pairwise([*batch_starts, len(max_matches)]))


class Overlap:
    """Runs of a text's consecutive seeds that also occur in a source, sorted by source and position.

    Run `i` covers the seeds at word positions `heads[i] .. tails[i]`, which occur in source
    `sources[i]` in any order. `theirs` holds the sources' concatenated words, delimited by the
    offsets in `bounds`.
    """

    def __init__(
        self,
        seeds: np.ndarray,
        source_words: np.ndarray,
        bounds: np.ndarray,
        seed_words: int,
    ) -> None:
        self.theirs = source_words
        self.bounds = bounds
        self.seed_words = seed_words
        self.their_seeds = hash_runs(source_words, seed_words)
        matches = self._shared(seeds)
        run_starts, run_ends = arrays.find_consecutive_runs(matches)
        self.sources = matches[run_starts] >> _POSITION_BITS
        self.heads = matches[run_starts] & _POSITION_MASK
        self.tails = matches[run_ends] & _POSITION_MASK

    def _shared(self, seeds: np.ndarray) -> np.ndarray:
        """Return the sorted seed matches, each a (source, text position) packed into one integer."""
        text_positions = _prefilter_hashes(seeds, self.their_seeds)
        text_positions = text_positions[arrays.stable_argsort(seeds[text_positions])]
        sorted_seeds = seeds[text_positions]
        source_positions = _prefilter_hashes(self.their_seeds, sorted_seeds)
        sources = self.bounds[1:].searchsorted(source_positions, "right")
        in_bounds = source_positions + self.seed_words <= self.bounds[1:][sources]
        source_seeds = self.their_seeds[source_positions]
        order = arrays.stable_argsort(source_seeds)
        order = order[in_bounds[order]]
        source_seeds = source_seeds[order]
        seed_idx = sorted_seeds.searchsorted(source_seeds)
        pairs = (sources[order] << _POSITION_BITS | seed_idx)[
            sorted_seeds.take(seed_idx, mode="clip") == source_seeds
        ]
        pairs.sort()
        pairs = pairs[arrays.run_start_mask(pairs)]
        seed_idx = pairs & _POSITION_MASK
        matches = pairs - seed_idx
        if (sorted_seeds[1:] == sorted_seeds[:-1]).any():
            counts = (
                sorted_seeds.searchsorted(sorted_seeds, "right")[seed_idx] - seed_idx
            )
            matches = matches.repeat(counts)
            seed_idx = arrays.concat_ranges(seed_idx, counts)
        matches += text_positions[seed_idx]
        matches.sort()
        return matches

    def foreign_words(self, words: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Count the words between each run and the previous one that do not occur in its source."""
        gap_starts = self.tails[runs - 1] + self.seed_words
        sources = self.sources[runs]
        gap_sizes = np.maximum(self.heads[runs] - gap_starts, 0)
        salts = np.arange(len(self.bounds) - 1, dtype=np.uint64) * GOLDEN_RATIO_64
        gap_hashes = words[arrays.concat_ranges(gap_starts, gap_sizes)] + salts[
            sources
        ].repeat(gap_sizes)
        source_hashes = self.theirs + salts.repeat(self.bounds[1:] - self.bounds[:-1])
        source_hashes = np.sort(
            source_hashes[_prefilter_hashes(source_hashes, gap_hashes)]
        )
        if not len(source_hashes):
            return gap_sizes
        is_unmatched = (
            source_hashes.take(source_hashes.searchsorted(gap_hashes), mode="clip")
            != gap_hashes
        )
        return np.bincount(
            np.arange(len(runs)).repeat(gap_sizes)[is_unmatched], minlength=len(runs)
        )


def _prefilter_hashes(hashes: np.ndarray, lookup_hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all `hashes` found in `lookup_hashes`, plus a few false positives."""
    mask = (16 << len(lookup_hashes).bit_length()) - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[lookup_hashes.view(np.int64) & mask] = True
    return bitmap.take(hashes.view(np.int64) & mask).nonzero()[0]
