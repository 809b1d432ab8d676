"""Tests for near-duplicate detection against a brute-force comparison of exact shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pointmill.llm import queries
from pointmill.llm.minmax_hash import MinMaxHash, compute_shingle_sets
from pointmill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.compare import sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_clashing_columns,
)
from tests.plans import get_query_plan, measure_shuffle_bytes


def shingles_of(text, size=5):
    words = corpora.tokenize(text)
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def find_near_duplicates_brute_force(texts):
    shingles = dict(enumerate(map(shingles_of, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    roots = corpora.find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]


def generate_borderline_texts():
    """Generate variants around the threshold, a transitive chain, and texts sharing a passage."""
    rng = random.Random(3)
    base = generate_words("base", 150)
    chain_words = generate_words("chain", 400)
    variants = []
    for i in range(150):
        edit_positions = set(rng.sample(range(150), rng.randint(1, 5)))
        variants.append(
            [
                f"e{i}" if pos in edit_positions else word
                for pos, word in enumerate(base)
            ]
        )
    chain = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    overlapping = [
        generate_words("passage", 80) + generate_words(i, 15) for i in range(40)
    ]
    boundary_cases = [
        generate_words("edge", 104),
        generate_words("edge", 84),
        generate_words("off", 104),
        generate_words("off", 83),
    ]
    texts = [
        " ".join(words) for words in variants + chain + overlapping + boundary_cases
    ]
    texts += [*EDGE_CASE_TEXTS * 2, *["A  b\nC"] * 100, "a b c", "a b", "É b", "é b"]
    return rng.sample(texts, len(texts))


def test_groups_match_brute_force_when_buckets_exceed_block_size(
    spark, as_on_a_cluster, configure
):
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "16k")
    texts = generate_borderline_texts()
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)), block_shingles=10_000
    )
    assert sorted_rows(result_df) == find_near_duplicates_brute_force(texts)


def test_signatures_give_unbiased_similarity_estimate_with_half_the_permutations():
    pairs = [(generate_words(i, 8)[:6], generate_words(i, 8)[2:]) for i in range(600)]
    texts = pa.array([" ".join(words) for pair in pairs for words in pair])
    hasher = MinMaxHash()
    signatures = hasher.signatures(*compute_shingle_sets(texts, 2))
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert signatures.shape[1] == 2 * hasher.bands * hasher.permutations_per_band
    assert estimates.mean() == pytest.approx(3 / 7, abs=0.005)
    assert np.var(estimates) < (3 / 7) * (4 / 7) / hasher.length


def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(spark):
    text_a, text_b, long_text = (
        " ".join(generate_words(seed, n)) for seed, n in [(1, 30), (2, 30), (3, 99_000)]
    )
    rows = [
        (5, text_a),
        (5, text_a),
        (6, text_a),
        (6, text_b),
        (7, text_b),
        (None, text_a),
    ]
    rows += [(8, None), (9, None), (10, long_text + " more"), (11, long_text)]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted_rows(deduped_df.select("doc_id", "kept")) == [
        (n, "mine") for n in (5, 8, 9, 10, None)
    ]


def test_texts_with_unique_ids_are_not_shuffled(spark, as_on_a_cluster):
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, [(1, "a b"), (2, "A b"), (3, "c"), (None, "c")])
    )
    assert "partitioning" not in get_query_plan(deduped_df)
    assert sorted_rows(deduped_df) == [(1, "a b"), (3, "c"), (None, "c")]


def test_buckets_are_shuffled_once_when_collisions_are_rare(spark, as_on_a_cluster):
    texts = [generate_words(i, 30) for i in range(5_000)] + [generate_words(0, 29)]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    bytes_per_band = (
        measure_shuffle_bytes(spark, lambda: find_near_duplicates(docs_df))
        / MinMaxHash().bands
    )
    assert 0 < bytes_per_band < 32 * len(texts)


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_near_duplicates_job_matches_reference_sql(spark, sample_book):
    corpora.assert_matches_sql(spark, queries.near_duplicates, sample_book)
