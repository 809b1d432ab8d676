"""Tests for subword sampling: distribution, determinism and encode/decode round trips."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from pointmill.llm import pieces, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def sample(vocabulary, texts, keys=None, alpha=0.5):
    keys = pa.array(range(len(texts)) if keys is None else keys, pa.int64())
    return pieces.sample_pieces(vocabulary, alpha, pa.array(texts, pa.string()), keys)


@settings(deadline=None, database=None)
@given(texts=st.lists(st.none() | st.text() | st.text(" ▁\n\rathe<s>0x"), max_size=5))
def test_any_text_round_trips_with_own_decoder_and_sentencepiece(
    vocabulary, library, texts
):
    ids = sample(vocabulary, texts)
    assert pieces.spell_pieces(vocabulary, ids).to_pylist() == texts
    assert [row and library.decode(row) for row in ids.to_pylist() if row] == [
        *filter(None, texts)
    ]


def test_sampled_segmentations_match_exact_distribution(vocabulary):
    log_probs = vocabulary.log_probabilities
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.surfaces)
        if log_probs[piece_id]
    }

    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if suffix[:end] in piece_to_id:
                yield from (
                    (piece_to_id[suffix[:end]], *tail)
                    for tail in iter_segmentations(suffix[end:])
                )

    segmentations = iter_segmentations(" thé other".encode())
    weights = {
        ids: math.exp(0.3 * sum(log_probs[piece_id] for piece_id in ids))
        for ids in segmentations
    }
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 40_000)
    observed = Counter(
        map(tuple, sample(vocabulary, ["thé other"] * 40_000, keys, 0.3).to_pylist())
    )
    assert len(observed) > 20 and set(observed) <= set(weights)
    for ids, weight in weights.items():
        expected = 40_000 * weight / sum(weights.values())
        assert abs(observed[ids] - expected) < 4 * math.sqrt(expected) + 3


def test_sampling_is_deterministic_per_key_regardless_of_batching(vocabulary):
    texts = [" ".join(generate_words(seed, 200)) for seed in range(5)]
    batched = sample(vocabulary, texts).to_pylist()
    unbatched = [
        sample(vocabulary, [text], [key])[0].as_py() for key, text in enumerate(texts)
    ]
    assert (
        batched
        == unbatched
        != sample(vocabulary, texts, range(10**6, 10**6 + 5)).to_pylist()
    )


def test_decoding_tolerates_special_ids_invalid_ids_and_invalid_utf8(
    vocabulary, library
):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = vocabulary.byte_ids[0xFF]
    ids = pa.array(
        [[1, word_id, None, -1, 10**6, 2], [invalid_byte_id], [], None],
        pa.list_(pa.int32()),
    )
    assert pieces.spell_pieces(vocabulary, ids).to_pylist() == ["the", "�", "", None]


def test_edge_case_rows_round_trip_on_spark(spark, vocabulary):
    long_text = " ".join(generate_words("long", 99_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (None, long_text),
        (99, long_text),
    ]
    encoded_df = queries.with_pieces(
        with_clashing_columns(make_documents_df(spark, rows)), vocabulary
    )
    actual = encoded_df.withColumn(
        "decoded", pieces.decode("piece_ids", vocabulary)
    ).collect()
    assert [row.decoded for row in actual] == [text for _, text in rows]
    assert [(row.piece_ids, row.n_pieces) for row in actual[:2]] == [(None, 0), ([], 0)]
    assert actual[-3].piece_ids == actual[-2].piece_ids != actual[-1].piece_ids
    assert queries.with_pieces(make_documents_df(spark, []), vocabulary).collect() == []


def test_sampled_pieces_job_round_trips_every_document(spark, sample_book):
    assert (
        queries.sampled_pieces(spark, sample_book).filter("round_trip").count() == 1_000
    )
