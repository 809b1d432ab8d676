"""SentencePiece encoding with subword sampling, and lossless decoding.

A segmentation is sampled with probability proportional to the product of its piece probabilities
raised to the power `alpha`, using forward filtering and backward sampling over the lattice of all
pieces that match the text (Kudo, 2018). Each random number is a hash of the seed, the row key and
the byte offset in the text, so results are deterministic across batches, partitions and reruns.

The lattice splits into independent segments wherever a pair of adjacent bytes occurs in no piece.
The forward pass runs once per distinct segment in a batch, and the backward pass once per
occurrence.
"""

import os
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from pointmill.llm import arrays
from pointmill.llm.words import GOLDEN_RATIO_64

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Log-space penalty for byte-fallback pieces, relative to the least likely normal piece, so they
# are sampled only when no other piece covers a character.
FALLBACK_PENALTY = 40.0


@dataclass(frozen=True)
class Vocabulary:
    """Surface bytes and log-probabilities (normal pieces only), indexed by piece id.

    `byte_ids` maps each of the 256 byte values to its fallback piece id.
    """

    surfaces: tuple[bytes, ...]
    log_probabilities: tuple[float | None, ...]
    byte_ids: tuple[int, ...]

    @classmethod
    def load(cls, model_path: str | os.PathLike) -> "Vocabulary":
        """Load a SentencePiece model. Byte fallback is required for lossless decoding.

        Unigram scores are already log-probabilities. BPE scores are integer merge ranks, which
        are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=os.fspath(model_path))
        byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = range(model.get_piece_size())
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece) for piece in normal_ids])
        if np.array_equal(scores, scores.round()):
            frequencies = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(frequencies / frequencies.sum())

        surfaces = {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        for piece in normal_ids:
            surfaces[piece] = (
                model.id_to_piece(piece).replace(SPACE_MARKER, " ").encode()
            )
        score_by_id = dict(zip(normal_ids, scores.tolist()))
        ordered_surfaces = tuple(surfaces.get(piece, b"") for piece in ids)
        return cls(ordered_surfaces, tuple(map(score_by_id.get, ids)), byte_ids)


def encode(
    text: Column | str,
    key: Column | str,
    vocabulary: Vocabulary,
    *,
    alpha: float = 0.5,
    seed: int = 0,
) -> Column:
    """Encode the full text as piece ids using a sampled segmentation, without normalisation.

    `alpha=0` samples segmentations uniformly, and larger values favour the most likely ones. A
    space is prepended, following the SentencePiece convention. Null text returns null and empty
    text an empty array. Rows with the same text and key (including null keys) get the same pieces.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")
    sample_udf = arrays.sliced_udf(
        partial(sample_pieces, vocabulary, alpha), "array<int>"
    )
    return sample_udf(text, F.xxhash64(F.lit(seed), key))


def decode(piece_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text. Any output of `encode` round-trips exactly.

    Null input returns null. Null, unknown and control ids are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    return arrays.sliced_udf(partial(spell_pieces, vocabulary), "string")(piece_ids)


def sample_pieces(
    vocabulary: Vocabulary, alpha: float, texts: pa.Array, keys: pa.Array
) -> pa.Array:
    """Encode one batch of texts using their 64-bit keys. See `encode`."""
    trie = _get_cached_trie(vocabulary, alpha)
    texts = texts.cast(pa.string())
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )
    data, text_bounds = arrays.unpack_bytes(prefixed)

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~trie.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_bounds] = True
    segment_bounds = np.flatnonzero(is_boundary)
    segments = arrays.pack_bytes(data, segment_bounds).dictionary_encode()
    lattice = _Lattice(trie, *arrays.unpack_bytes(segments.dictionary))

    # Subtract each text's start offset so that its random stream plus an index into `data`
    # depends only on the key and the offset within the text.
    streams = keys.to_numpy().view(np.uint64) - text_bounds[:-1].astype(np.uint64)
    stream = np.repeat(streams, np.diff(np.searchsorted(segment_bounds, text_bounds)))
    start = segment_bounds[:-1]
    remaining = np.diff(segment_bounds)
    lane = lattice.lanes[segments.indices.to_numpy()]
    piece_ending_at = np.full(len(data), -1, np.int32)
    while len(remaining):
        last_idx = start + remaining - 1
        bits = arrays.mix64(
            (stream + last_idx.view(np.uint64)) * GOLDEN_RATIO_64
        ) >> np.uint64(40)
        piece_ending_at[last_idx], length = lattice.draw(
            lane, remaining, bits.astype(np.float32) / 2**24
        )
        remaining = remaining - length
        active = np.flatnonzero(remaining)
        stream = stream[active]
        start = start[active]
        remaining = remaining[active]
        lane = lane[active]

    ends = np.flatnonzero(piece_ending_at >= 0)
    offsets = np.searchsorted(ends, text_bounds).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, piece_ending_at[ends], mask=texts.is_null()
    )


def spell_pieces(vocabulary: Vocabulary, piece_ids: pa.Array) -> pa.Array:
    """Decode one batch of piece id lists. See `decode`."""
    surfaces = _surfaces_to_arrow(vocabulary)
    ids, bounds = arrays.unpack_lists(piece_ids)
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(surfaces)))
    data, piece_bounds = arrays.unpack_bytes(
        surfaces.take(pc.if_else(in_range, ids, None))
    )
    byte_strings = arrays.pack_bytes(data, piece_bounds[bounds]).to_pylist()
    texts = [text.removeprefix(b" ").decode(errors="replace") for text in byte_strings]
    return pa.array(texts, pa.string(), mask=np.asarray(piece_ids.is_null()))


class _Trie:
    """Byte-level trie of pieces. Terminal nodes store the piece id and its alpha-scaled score."""

    DEAD, ROOT = 0, 1

    def __init__(self, vocabulary: Vocabulary, alpha: float) -> None:
        pieces = {
            surface: (piece, alpha * score)
            for piece, (surface, score) in enumerate(
                zip(vocabulary.surfaces, vocabulary.log_probabilities)
            )
            if score is not None
        }
        fallback_score = min(score for _, score in pieces.values()) - FALLBACK_PENALTY
        for byte, piece in enumerate(vocabulary.byte_ids):
            pieces.setdefault(bytes([byte]), (piece, fallback_score))
        prefixes = sorted(
            {surface[:end] for surface in pieces for end in range(len(surface) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes, self.ROOT)}

        n_nodes = len(nodes) + 1
        self.depth = max(map(len, pieces))
        self.children = np.zeros(n_nodes << 8, np.min_scalar_type(n_nodes))
        self.joinable = np.zeros(1 << 16, bool)
        self.pieces = np.zeros(n_nodes, np.int32)
        self.scores = np.full(n_nodes, -np.inf, np.float32)
        for prefix in prefixes[1:]:
            self.children[nodes[prefix[:-1]] << 8 | prefix[-1]] = nodes[prefix]
            if len(prefix) > 1:
                self.joinable[prefix[-2] << 8 | prefix[-1]] = True
        for surface, (piece, score) in pieces.items():
            self.pieces[nodes[surface]], self.scores[nodes[surface]] = piece, score


class _Lattice:
    """Segmentation lattice built by a byte-wise forward pass, vectorised across segments.

    Segments are assigned to `lanes` by descending length, so the active lanes at any offset come
    first. For each segment prefix, the lattice stores the CDF of its final piece by piece length.
    """

    def __init__(self, trie: _Trie, data: np.ndarray, bounds: np.ndarray) -> None:
        lengths = np.diff(bounds)
        order = np.argsort(-lengths)
        starts = bounds[order]
        active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        self.trie = trie
        self.lanes = np.argsort(order)
        self.first_row = arrays.lengths_to_bounds(active_counts)
        self.nodes = np.zeros((trie.depth, len(data)), trie.children.dtype)
        self.cumulative = np.zeros((trie.depth, len(data)), np.float32)

        # Row d of `nodes` is the trie state for the last d bytes. Row d of `forward` is the
        # log-weight of all segmentations before those bytes, relative to that of the full prefix.
        nodes = np.full((1, len(order)), trie.ROOT)
        forward = np.zeros((1, len(order)), np.float32)
        for offset, n_active in enumerate(active_counts.tolist()):
            nodes = trie.children[
                nodes[:, :n_active] << 8 | data[starts[:n_active] + offset]
            ]
            depth = np.flatnonzero(nodes.any(axis=1))[-1] + 1
            nodes = nodes[:depth]
            forward = forward[:depth, :n_active]
            log_weights = forward + trie.scores[nodes]
            max_log_weight = log_weights.max(axis=0)
            cumulative = np.cumsum(np.exp(log_weights - max_log_weight), axis=0)
            rows = slice(self.first_row[offset], self.first_row[offset + 1])
            self.nodes[:depth, rows] = nodes
            self.cumulative[:depth, rows] = cumulative / cumulative[-1]
            log_total = max_log_weight + np.log(cumulative[-1])
            forward = np.concatenate(
                [np.zeros((1, n_active), np.float32), forward - log_total]
            )
            nodes = np.concatenate([np.full((1, n_active), trie.ROOT), nodes])

    def draw(
        self, lanes: np.ndarray, lengths: np.ndarray, uniforms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample the final piece of each (lane, length) prefix; return piece ids and lengths."""
        rows = self.first_row[lengths - 1] + lanes
        depths = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        for cumulative in self.cumulative:
            pending = pending[cumulative[rows[pending]] <= uniforms[pending]]
            if not len(pending):
                break
            depths[pending] += 1
        return self.trie.pieces[self.nodes[depths, rows]], depths + 1


_get_cached_trie = lru_cache(maxsize=1)(_Trie)


@lru_cache(maxsize=1)
def _surfaces_to_arrow(vocabulary: Vocabulary) -> pa.Array:
    return pa.array(vocabulary.surfaces, pa.large_binary())
