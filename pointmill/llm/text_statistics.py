"""Language-agnostic text statistics that distinguish prose from spam, lists and boilerplate."""

import string

import numpy as np
import pyarrow as pa

from pointmill.llm.arrays import segment_ids, run_start_mask, segment_sums
from pointmill.llm.words import GOLDEN_RATIO_64, TokenizedTexts, hash_spans

# Character classes measured as a fraction of bytes. The rest is lower-case and non-ASCII text.
_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
}
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES.values(), 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)

STATISTICS = (
    *_CHAR_CLASSES,
    "log_words",
    "log_word_length",
    "word_length_variation",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` over each full text. Nulls are treated as empty strings."""
    words = TokenizedTexts(texts)
    n_bytes = np.diff(words.text_bounds)
    n_words = np.maximum(words.counts, 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds, np.float64) / n_words

    class_ids = _BYTE_TO_CHAR_CLASS[words.data]
    statistics = {
        name: segment_sums(class_ids == class_id, words.text_bounds, np.int32) / n_bytes
        for class_id, name in enumerate(_CHAR_CLASSES, 1)
    }
    lengths = words.ends - words.starts
    hashes = words.hashes()
    mean_length = average_over_words(lengths)
    length_stddev = np.sqrt(
        np.maximum(average_over_words(lengths**2) - mean_length**2, 0)
    )
    prev_hashes = np.where(
        run_start_mask(segment_ids(words.bounds)), np.uint64(0), np.roll(hashes, 1)
    )
    statistics |= {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(mean_length),
        "word_length_variation": length_stddev / np.maximum(mean_length, 1),
        "short_words": average_over_words((lengths >= 2) & (lengths <= 4)),
        "long_words": average_over_words(lengths >= 15),
        "doubled_words": average_over_words(hashes == prev_hashes),
        "repeated_words": _duplicate_fraction(hashes, words.bounds),
        "repeated_word_pairs": _duplicate_fraction(
            prev_hashes * GOLDEN_RATIO_64 + hashes, words.bounds
        ),
        "repeated_lines": _duplicate_fraction(*_hash_lines(words)),
    }
    return np.column_stack([statistics[name] for name in STATISTICS])


def _hash_lines(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    starts, ends = starts[starts < ends], ends[starts < ends]
    return hash_spans(words.data, starts, ends), np.searchsorted(
        starts, words.text_bounds
    )


def _duplicate_fraction(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the fraction of values in each segment that duplicate an earlier value in it."""
    # Pack the segment id into the high bits so a single sort orders the values within each segment.
    sorted_keys = np.sort(
        segment_ids(bounds).astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20)
    )
    return segment_sums(~run_start_mask(sorted_keys), bounds) / np.maximum(
        np.diff(bounds), 1
    )
