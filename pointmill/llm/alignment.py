"""Seed, chain and align two sequences of word hashes.

Seeds are minimizers (Schleimer, Wilkerson and Aiken, 2003); a window of one selects every n-gram.
Seeds shared by two texts are merged into anchors, and anchors are chained collinearly with a gap
penalty. Each chain is aligned by filling its gaps and extending its ends with the
furthest-reaching diagonals algorithm of Ukkonen (1985).
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from operator import add, sub
from typing import NamedTuple

import numpy as np

from pointmill.llm.arrays import segment_ids
from pointmill.llm.words import hash_runs

# Extensions: (edit cost, direction, text pos, source pos) -> (text words, source words, edits).
AlignmentCache = dict[tuple[float, int, int, int], tuple[int, ...]]


class Anchor(NamedTuple):
    """An exact match of consecutive words, with its start offsets in the text and the source."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    """Words `[start, end)` of a text, aligned to a range of the source with `edits` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def find_minimizers(
    hashes: np.ndarray, offsets: np.ndarray, seed_words: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum seeds in each window of `window` seeds.

    All ties are kept, except that a run of one repeated word yields one seed per window.
    """
    seeds = hash_runs(hashes, seed_words)
    text_ids = segment_ids(offsets)
    n_windows = len(seeds) - window + 1
    selected = np.zeros(len(seeds), bool)
    if n_windows > 0:
        window_min = seeds[:n_windows].copy()
        for shift in range(1, window):
            np.minimum(window_min, seeds[shift : shift + n_windows], out=window_min)
        in_same_text = text_ids[:n_windows] == text_ids[-n_windows:]
        for shift in range(window):
            shifted = slice(shift, shift + n_windows)
            selected[shifted] |= (seeds[shifted] == window_min) & in_same_text
    repeats = (
        np.flatnonzero((seeds[1:-1] == seeds[:-2]) & (seeds[1:-1] == seeds[2:])) + 1
    )
    interior = repeats[selected[repeats - 1] & selected[repeats + 1]]
    selected[interior[(interior - offsets[text_ids[interior]]) % window != 0]] = False
    positions = np.flatnonzero(selected)
    return positions, seeds[positions]


def find_inner_periods(
    positions: np.ndarray, seeds: np.ndarray, max_period: int
) -> np.ndarray:
    """Return the shortest period at which the text repeats on both sides of each seed, or 0."""
    periods = np.zeros(len(seeds), np.int32)
    for period in range(min(max_period, (len(seeds) - 1) // 2), 0, -1):
        repeats = np.flatnonzero(seeds[period:] == seeds[:-period])
        mids = repeats[period:][repeats[period:] - repeats[:-period] == period]
        periods[
            mids[positions[mids + period] - positions[mids - period] == 2 * period]
        ] = period
    return periods


class MaxFenwickTree:
    """Fenwick tree for prefix maxima, with O(log n) updates and queries."""

    NOTHING = (-math.inf, -1)

    def __init__(self, size: int) -> None:
        self._best = [self.NOTHING] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Update the tree with a (score, ID) entry at a 1-based index."""
        nodes = self._best
        # Each node's range contains the previous one's, so stop at the first that is not improved.
        while index < len(nodes) and entry > nodes[index]:
            nodes[index] = entry
            index += index & -index

    def best(self, index: int) -> tuple[float, int]:
        """Return the maximum entry at indices 1 through `index`."""
        nodes = self._best
        best = nodes[index]
        while index := index & (index - 1):
            if nodes[index] > best:
                best = nodes[index]
        return best


def chain_anchors(anchors: Sequence[Anchor], gap_cost: float) -> list[list[Anchor]]:
    """Partition anchors into collinear chains, highest-scoring first.

    A chain's score is its total anchor length minus `gap_cost` per word skipped in either text. The
    penalty separates into one term per anchor, so a sweep over the text finds the best predecessor
    as a prefix maximum, indexed by source end, over the anchors that have already ended.
    """
    if len(anchors) < 2:
        return [[anchor] for anchor in anchors]
    anchors = sorted(anchors)
    ends = [start + length for start, _, length in anchors]
    source_ends = [source_start + length for _, source_start, length in anchors]
    tree_keys = sorted(set(source_ends))
    tree = MaxFenwickTree(len(tree_keys))
    pending = sorted(range(len(anchors)), key=ends.__getitem__, reverse=True)
    scores = []
    predecessors = []
    sweep_idx = pending.pop()
    for start, source_start, length in anchors:
        while ends[sweep_idx] <= start:
            adj_score = scores[sweep_idx] + gap_cost * (
                ends[sweep_idx] + source_ends[sweep_idx]
            )
            tree.offer(
                bisect_right(tree_keys, source_ends[sweep_idx]), (adj_score, sweep_idx)
            )
            sweep_idx = pending.pop()
        adj_score, prev_idx = tree.best(bisect_right(tree_keys, source_start))
        gain = adj_score - gap_cost * (start + source_start)
        scores.append(length + gain if gain > 0 else float(length))
        predecessors.append(prev_idx if gain > 0 else None)

    chains, unused = [], set(range(len(anchors)))
    for anchor_idx in sorted(unused, key=scores.__getitem__, reverse=True):
        if anchor_idx not in unused:
            continue
        chain = []
        while anchor_idx in unused:
            unused.remove(anchor_idx)
            chain.append(anchors[anchor_idx])
            anchor_idx = predecessors[anchor_idx]
        chains.append(chain[::-1])
    return chains


def compute_edit_cost(min_identity: float) -> float:
    """Return the passage words needed per edit, less an epsilon so `min_identity` is inclusive."""
    return 1 / max(1 - min_identity, 1e-9) - 1e-9


def find_last_at_least(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the index of the last value at or above each threshold, or -1 if there is none."""
    return (
        len(values) - 1 - np.maximum.accumulate(values[::-1]).searchsorted(thresholds)
    )


def align_chain(
    text: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    min_identity: float,
    max_edits: int,
    cache: AlignmentCache | None = None,
) -> Iterator[Passage]:
    """Yield the passages along a chain whose word identity is at least `min_identity`.

    A gap that needs more than `max_edits` edits ends a passage. Both ends are extended across edits
    as long as the matching words beyond them offset the edit cost. Identity is measured over the
    whole passage, so it may be lower locally. Passages may overlap.

    Calls with the same two texts and limits can share `cache` to avoid recomputing extensions.
    """
    edit_cost = compute_edit_cost(min_identity)
    for segments, gaps in _extend_and_group_anchors(
        text, source, chain, edit_cost, max_edits, cache
    ):
        for passage in (
            segments
            if len(segments) == 1
            else _merge_segments(segments, gaps, edit_cost)
        ):
            start, end, source_start, source_end, edits = passage
            left = _DirectionalAligner(
                text, source, start - 1, source_start - 1, -1, -1, -1
            )
            words, source_words, left_edits = left.extension(
                edit_cost, max_edits, cache
            )
            yield Passage(
                start - words,
                end,
                source_start - source_words,
                source_end,
                edits + left_edits,
            )


def _merge_segments(
    segments: list[Passage], gaps: list[int], edit_cost: float
) -> Iterator[Passage]:
    """Merge consecutive segments into maximal passages whose length covers their edit cost."""
    cum_edits = [
        *accumulate(segment.edits + gap for segment, gap in zip(segments, gaps))
    ]
    scores = [
        segment.end - edit_cost * edits for segment, edits in zip(segments, cum_edits)
    ]
    suffix_max = [*accumulate(reversed(scores), max)]
    last_merged = -1
    for head, edits in zip(segments, cum_edits):
        prior_edits = edits - head.edits
        last = (
            len(segments)
            - 1
            - bisect_left(suffix_max, head.start - edit_cost * prior_edits)
        )
        if last > last_merged:
            last_merged, (_, end, _, source_end, _) = last, segments[last]
            yield Passage(
                head.start,
                end,
                head.source_start,
                source_end,
                cum_edits[last] - prior_edits,
            )


def extend_passage_ends(
    text: Sequence[int],
    source: Sequence[int],
    passage: Passage,
    min_identity: float,
    max_edits: int,
    cache: AlignmentCache | None = None,
) -> Passage:
    """Extend both ends where matches outnumber edits, if the result still meets `min_identity`."""
    start, end, source_start, source_end, edits = passage
    left = _DirectionalAligner(text, source, start - 1, source_start - 1, -1, -1, -1)
    right = _DirectionalAligner(
        text, source, end, source_end, 1, len(text), len(source)
    )
    left = left.extension(2, max_edits, cache)
    right = right.extension(2, max_edits, cache)
    start = start - left[0]
    end = end + right[0]
    edits = edits + left[2] + right[2]
    if edits * compute_edit_cost(min_identity) > end - start:
        return passage
    return Passage(start, end, source_start - left[1], source_end + right[1], edits)


def _extend_and_group_anchors(
    text: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    edit_cost: float,
    max_edits: int,
    cache: AlignmentCache | None,
) -> list[tuple[list[Passage], list[int]]]:
    """Extend anchors forwards and split at long gaps into (segments, edits before each) groups."""
    groups, prev = [], None
    for start, source_start, length in chain:
        end = start + length
        source_end = source_start + length
        if prev and end <= prev.end:
            continue
        gap = None
        if (
            prev
            and (overlap := max(prev.end - start, prev.source_end - source_start, 0))
            < length
        ):
            stops = start + overlap, source_start + overlap
            gap = _DirectionalAligner(
                text, source, prev.end, prev.source_end, 1, *stops
            ).distance(max_edits)
        if gap is None:
            groups.append(([], []))
        else:
            start, source_start = stops
        right = _DirectionalAligner(
            text, source, end, source_end, 1, len(text), len(source)
        )
        words, source_words, edits = right.extension(edit_cost, max_edits, cache)
        prev = Passage(
            start, end + words, source_start, source_end + source_words, edits
        )
        groups[-1][0].append(prev)
        groups[-1][1].append(gap or 0)
    return groups


class _DirectionalAligner:
    """Aligns two sequences in one direction between the given start and stop positions."""

    def __init__(self, text, source, pos, source_pos, step, stop, source_stop) -> None:
        self.text = text
        self.source = source
        self.at = pos
        self.source_at = source_pos
        self.step = step
        self.room = abs(stop - pos)
        self.source_room = abs(source_stop - source_pos)

    def distance(self, max_edits: int) -> int | None:
        """Return the edit distance between the full ranges, or None if it exceeds `max_edits`."""
        if abs(self.room - self.source_room) > max_edits:
            return None
        if self.room > max_edits:
            tokens, source_tokens = self._next_words(4 * max_edits, 5 * max_edits)
            if (
                len(tokens) - sum(map(set(source_tokens).__contains__, tokens))
                > max_edits
            ):
                return None
        wavefront = {0: self._slide(0, 0)}
        for edits in range(max_edits + 1):
            if wavefront.get(self.source_room - self.room) == self.room:
                return edits
            wavefront = self._edit(wavefront)
        return None

    def extension(
        self,
        edit_cost: float,
        lookahead_edits: int,
        cache: AlignmentCache | None = None,
    ) -> tuple[int, int, int]:
        """Return (text words, source words, edits) for the highest-scoring prefix alignment."""
        wavefront = {0: self._slide(0, 0)}
        best_score = wavefront[0]
        best = (wavefront[0], wavefront[0], 0)
        edits, visited, step = 0, {}, self.step
        while wavefront and edits - best[2] < lookahead_edits:
            if self.room - (edits + 1) * edit_cost <= best_score:
                break
            if edits == best[2] and cache is not None:
                key = (
                    edit_cost,
                    step,
                    self.at + step * best[0],
                    self.source_at + step * best[1],
                )
                if key in cache:
                    best = tuple(map(add, best, cache[key]))
                    break
                visited[key] = best
            if edits == best[2] and not self._may_gain(
                *best[:2], int(edit_cost), lookahead_edits
            ):
                break
            wavefront = self._edit(wavefront)
            edits = edits + 1
            for diag, words in wavefront.items():
                if words - edits * edit_cost > best_score:
                    best_score = words - edits * edit_cost
                    best = (words, words + diag, edits)
            if best[2] == edits:
                wavefront = {best[1] - best[0]: best[0]}
        for key, prefix in visited.items():
            cache[key] = tuple(map(sub, best, prefix))
        return best

    def _may_gain(
        self, words: int, source_words: int, min_run: int, lookahead_edits: int
    ) -> bool:
        """Return whether the score might improve, which takes `min_run` matches after an edit."""
        window_size = lookahead_edits * min_run + 1
        tokens, source_tokens = self._next_words(
            window_size, window_size, words, source_words
        )
        if min_run < 4:
            return min_run < 2 or not set(pairwise(tokens)).isdisjoint(
                pairwise(source_tokens)
            )
        four_grams = set(zip(tokens, tokens[1:], tokens[2:], tokens[3:]))
        return not four_grams.isdisjoint(
            zip(source_tokens, source_tokens[1:], source_tokens[2:], source_tokens[3:])
        )

    def _next_words(
        self, count: int, source_count: int, words: int = 0, source_words: int = 0
    ) -> tuple[list[int], list[int]]:
        """Return up to `count` and `source_count` words past the prefixes, in document order."""
        count = min(count, self.room - words)
        source_count = min(source_count, self.source_room - source_words)
        pos = self.at + self.step * words
        source_pos = self.source_at + self.step * source_words
        if self.step < 0:
            pos = pos + 1 - count
            source_pos = source_pos + 1 - source_count
        return [*self.text[pos : pos + count]], [
            *self.source[source_pos : source_pos + source_count]
        ]

    def _edit(self, wavefront: dict[int, int]) -> dict[int, int]:
        """Advance the wavefront by one edit. Diagonals are keyed by source minus text offset."""
        next_wavefront: dict[int, int] = {}
        text_len = self.room
        source_len = self.source_room
        get_offset = next_wavefront.get
        for diag, words in wavefront.items():
            source_has_next = words + diag < source_len
            if words < text_len:
                if source_has_next and words >= get_offset(diag, -1):
                    next_wavefront[diag] = words + 1
                if words >= get_offset(diag - 1, -1):
                    next_wavefront[diag - 1] = words + 1
            if source_has_next and words > get_offset(diag + 1, -1):
                next_wavefront[diag + 1] = words
        text = self.text
        source = self.source
        step = self.step
        pos, source_pos = self.at, self.source_at
        for diag, words in next_wavefront.items():
            if (
                words < text_len
                and words + diag < source_len
                and text[pos + step * words]
                == source[source_pos + step * (words + diag)]
            ):
                next_wavefront[diag] = self._slide(diag, words + 1)
        return next_wavefront

    def _slide(self, diag: int, words: int) -> int:
        text = self.text
        source = self.source
        step = self.step
        pos = self.at + step * words
        source_pos = self.source_at + step * (words + diag)
        max_words = min(self.room, self.source_room - diag)
        while words < max_words and text[pos] == source[source_pos]:
            words = words + 1
            pos = pos + step
            source_pos = source_pos + step
        return words
