"""Tests for vectorized sorting and overlap detection against naive implementations."""

import numpy as np
import pytest

from pointmill.llm import arrays
from pointmill.llm.overlaps import Overlap
from pointmill.llm.words import hash_runs


@pytest.mark.parametrize("size", [0, 5, 3_000])
def test_packed_sorts_match_numpy_stable_sort(size):
    rng = np.random.default_rng(1)
    wide = rng.choice([-(1 << 63), -4, 0, (1 << 63) - 9], size) + rng.integers(
        0, 9, size
    )
    narrow = rng.integers(-3, 3, size).astype(np.int32)
    keys = wide.view(np.uint64)
    assert arrays.stable_argsort(keys).tolist() == keys.argsort(kind="stable").tolist()
    for columns in [(wide, narrow), (narrow, wide), (narrow, narrow[::-1])]:
        assert (
            arrays.argsort_by_columns(*columns).tolist()
            == np.lexsort(columns[::-1]).tolist()
        )


@pytest.mark.parametrize("alphabet", [1, 4, 1_000])
def test_overlap_lists_matching_seeds_per_source(alphabet):
    rng = np.random.default_rng(2)
    text, *sources = (
        rng.integers(0, alphabet, n, np.uint64) for n in (900, 0, 3, 4, 60, 700)
    )
    bounds = arrays.lengths_to_bounds([*map(len, sources)])
    overlap = Overlap(hash_runs(text, 4), np.concatenate(sources), bounds, 4)
    runs = zip(overlap.sources, overlap.heads, overlap.tails)
    assert [(n, pos) for n, first, last in runs for pos in range(first, last + 1)] == [
        (n, pos)
        for n, source in enumerate(sources)
        for pos in np.flatnonzero(np.isin(hash_runs(text, 4), hash_runs(source, 4)))
    ]
