"""Tests for the vector range join and nearest neighbour search against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from pointmill.llm import queries
from pointmill.llm.neighbour_graph import build_neighbour_graph
from pointmill.llm.neighbour_search import search_neighbours
from pointmill.llm.similar_vectors import find_similar_vectors
from tests.compare import sorted_rows
from tests.llm import corpora
from tests.llm.corpora import make_embeddings_df, with_clashing_columns

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def compute_pairwise_cosines(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -2)
    return cosines


@pytest.mark.parametrize("dimensions", [4, 32])
def test_range_join_matches_brute_force_when_cells_exceed_block_size(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    scattered = rng.normal(size=(500, dimensions))
    clustered = scattered[0] + 0.03 * rng.normal(size=(400, dimensions))
    borderline = scattered[1] + 0.35 * rng.normal(size=(200, dimensions))
    vectors = rng.permutation(
        np.vstack([scattered, clustered, borderline, clustered[[0] * 100]])
    )
    adjacency = compute_pairwise_cosines(vectors) >= 0.9
    roots = corpora.find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = find_similar_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist())), block_size=100
    )
    assert sorted_rows(result_df) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in roots
    ]


def test_range_join_handles_edge_case_vectors(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2, 100),
        (None, [1.0]),
        (1, [1.0]),
        (1, [1.0]),
        (1, None),
    ]
    rows += [(2, [9.0, 3.0, 3.0, 1.0]), (3, [8.9999, -3.0, -3.0, -1.0])]
    rows += [(4, [0.0, 1e300]), (5, [0.0, 1e-300, 0.0])]
    actual = sorted_rows(
        find_similar_vectors(with_clashing_columns(make_embeddings_df(spark, rows)))
    )
    assert actual == [
        *[(1, 1, 1, True)] * 3,
        *[(2, 1, 1, False), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False)],
        *((n, 0, n, True) for n in [*range(100, 112), None]),
    ]


def test_range_join_job_matches_reference_sql(spark, sample_book):
    corpora.assert_matches_sql(spark, queries.similar_embeddings, sample_book)


def test_search_job_reaches_90_percent_recall_with_exact_scores(spark, large_book):
    embeddings = pq.read_table(f"{large_book}/embeddings.parquet").sort_by("vec_id")
    cosines = compute_pairwise_cosines(np.array(embeddings["embedding"].to_pylist()))
    query_ids = range(0, len(embeddings), 50)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-cosines[query_id])[:5]
    }
    actual = sorted_rows(queries.nearest_neighbours(spark, large_book))
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.9 * len(expected)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(cosines[query_id, vec_id], abs=1e-12)


def test_search_maintains_recall_with_thousands_of_near_duplicates(spark):
    rng = np.random.default_rng(3)
    clusters = [
        rng.normal(size=64) + noise * rng.normal(size=(size, 64))
        for noise, size in ((0.003, 3_000), (0.0001, 1_000))
    ]
    vectors = rng.permutation(np.vstack([*clusters, rng.normal(size=(1_000, 64))]))
    cosines = compute_pairwise_cosines(vectors)
    query_ids = range(0, len(vectors), 50)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-cosines[query_id])[:5]
    }
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = search_neighbours(
        build_neighbour_graph(embeddings_df),
        embeddings_df.filter("vec_id % 50 = 0"),
        k=5,
    )
    recall = len(
        expected & {(row.query_id, row.vec_id) for row in result_df.collect()}
    ) / len(expected)
    assert recall >= 0.9


def test_search_returns_all_valid_neighbours_and_breaks_ties_by_id(spark):
    rows = [
        *enumerate(INVALID_VECTORS, 100),
        (None, [1.0]),
        *[(1, [-1.0])] * 2,
        (2, [3.0, 4.0]),
    ]
    rows += [(n, [2.0, 0.0]) for n in range(1_000, 1_300)]
    graph = build_neighbour_graph(
        with_clashing_columns(make_embeddings_df(spark, rows))
    )
    query_rows = [
        (1_001, [2.0, 0.0]),
        *[(7, [0.0, 1.0, 0.0])] * 2,
        (8, None),
        (None, [1.0]),
    ]
    result_df = search_neighbours(
        graph, with_clashing_columns(make_embeddings_df(spark, query_rows)), k=3
    )
    assert sorted_rows(result_df) == [
        *[(7, 1, 2, 0.8), (7, 2, 1, 0.0), (7, 3, 1_000, 0.0)],
        *[(1_001, 1, 1_000, 1.0), (1_001, 2, 1_002, 1.0), (1_001, 3, 1_003, 1.0)],
    ]
    assert (
        search_neighbours(
            graph, make_embeddings_df(spark, query_rows[:1]), k=400
        ).count()
        == 301
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0, 2.0])]], ids=["no vector", "one vector"]
)
def test_fewer_than_two_vectors_yield_no_neighbours_or_similar_pairs(spark, rows):
    embeddings_df = make_embeddings_df(spark, rows)
    assert search_neighbours(
        build_neighbour_graph(embeddings_df), embeddings_df, k=5
    ).isEmpty()
    assert sorted_rows(find_similar_vectors(embeddings_df)) == [(1, 0, 1, True)] * len(
        rows
    )
