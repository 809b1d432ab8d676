"""Tests for the quality and toxicity classifiers. All abusive and spam text is synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pointmill.llm import queries
from pointmill.llm.quality import FourierFeatures, fit_quality_model, fit_isotonic_curve
from pointmill.llm.text_statistics import STATISTICS, compute_text_statistics
from pointmill.llm.toxicity import ToxicityModel, fit_toxicity_model
from pointmill.llm.toxicity_grammar import Lexicon, score_clause
from pointmill.llm.transducers import Arc, Transducer
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    table,
    with_clashing_columns,
)

JOBS = [
    pytest.param(queries.quality_scores, "quality", 5, 0, 0.3, id="quality"),
    pytest.param(queries.toxicity_scores, "toxic", 3, 1, 0.7, id="toxicity"),
]


def make_labels_df(spark, label_col, rows):
    return table(spark, rows, **{"doc_id": pa.int64(), label_col: pa.int32()})


@pytest.mark.parametrize(("job", "label", "folds", "fold", "threshold"), JOBS)
def test_predicts_held_out_labels(
    spark, large_book, job, label, folds, fold, threshold
):
    labels = pq.read_table(f"{large_book}/labels.parquet").to_pandas()
    scored = job(spark, large_book).toArrow().to_pandas()
    fold_ids = scored.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds
    )
    assert (scored.held_out == (fold_ids == fold)).all() and scored.score.between(
        0, 1
    ).all()
    assert (scored.predicted == (scored.score >= threshold)).all()
    held_out = scored[scored.held_out].merge(labels)
    recall_by_class = (
        (held_out.predicted == held_out[label]).groupby(held_out[label]).mean()
    )
    assert recall_by_class.min() > 0.9 and recall_by_class.max() > 0.99


@pytest.mark.parametrize(("job", "label", "folds", "fold", "threshold"), JOBS)
def test_held_out_labels_do_not_leak_into_training(
    spark, small_book, tmp_path, job, label, folds, fold, threshold
):
    labels = pq.read_table(f"{small_book}/labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    labels.loc[is_held_out, label] = 1 - labels[label]
    labels.to_parquet(tmp_path / "labels.parquet")
    text_only_docs = pq.read_table(
        f"{small_book}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(text_only_docs, tmp_path / "documents.parquet")
    assert_same_rows(job(spark, str(tmp_path)), job(spark, small_book))


def test_text_statistics_match_hand_computed_values():
    rows = compute_text_statistics(pa.array(["GO go\nGO go\ngo!! 12", None, "12 12"]))
    actual = dict(zip(STATISTICS, rows[0]))
    expected = {
        "capitals": 4 / 20,
        "exclamations": 2 / 20,
        "doubled_words": 0,
        "repeated_words": 2 / 6,
        "repeated_word_pairs": 1 / 6,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert np.array_equal(rows[2], compute_text_statistics(pa.array(["12 12"]))[0])


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 4))
    feature_map = FourierFeatures(
        np.zeros(4), np.ones(4), rng.normal(size=(4, 8_000)) / 2
    )
    features = feature_map(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2**2))
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_calibration_pools_decreasing_bins():
    _, probabilities = fit_isotonic_curve(
        [(0.1, 0, 2), (0.2, 3, 4), (0.3, 1, 2), (0.4, 0, 2), (0.5, 1, 1)]
    )
    assert probabilities.tolist() == [0, 0.5, 0.5, 0.5, 1]


def test_quality_model_fits_and_scores_with_edge_case_rows(spark):
    def make_text(doc_id):
        return ("!! " if doc_id % 2 else " ").join(generate_words(doc_id, 30 + doc_id))

    rows = [
        *((n, make_text(n)) for n in range(80)),
        (0, make_text(0)),
        (None, make_text(1)),
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, " ".join(generate_words("long", 99_000))),
    ]
    labels = [
        *((n, 1 - n % 2) for n in range(60)),
        (0, 1),
        (1, None),
        (None, 1),
        (3, 7),
        (100, 1),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    model = fit_quality_model(docs_df, make_labels_df(spark, "quality", labels))
    scores = [row[0] for row in docs_df.select(model.score("text")).collect()]
    assert [score > 0.5 for score in scores[:82]] == [True, False] * 41
    assert scores[82:85] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)


def test_empty_training_data_gives_neutral_models(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "some words")])
    model = fit_quality_model(empty_df, make_labels_df(spark, "quality", []))
    assert docs_df.select(model.score("text")).first()[0] == 0.5
    assert (
        empty_df.select(model.score("text"), ToxicityModel().assess("text")).collect()
        == []
    )
    assert (
        fit_toxicity_model(empty_df, make_labels_df(spark, "toxic", []))
        == ToxicityModel()
    )


def test_composition_multiplies_arc_weights_and_sums_over_paths():
    first = Transducer(0, {0: {"a": [Arc("x", 0, 2), Arc("y", 0, 3)]}}, frozenset([0]))
    arcs = {
        0: {"x": [Arc("x", 0, 5)], "y": [Arc("y", 1, 7)]},
        1: {"x": [Arc("x", 1, 1)]},
    }
    exactly_one_y = Transducer(0, arcs, frozenset([1]))
    total = first.compose(exactly_one_y).total_weight(
        [{"a": 1.0}, {"a": 0.5, "b": 9.0}]
    )
    assert total == 0.5 * (2 * 5 * 3 * 7 + 3 * 7 * 2 * 1)


@pytest.mark.parametrize(
    ("clause", "weight"),
    [
        ("what an idiot", 1),
        ("you are such an idiot", 2),
        ("you're a stupid idiot", 3.4),
        ("you are not an idiot", 0.1),
        ("i do not like that idiot", 1),
        ("the critic called the mayor an idiot", 0.15),
        ('the word "idiot" is rude', 0.15),
        ('"hello" to that idiot', 1),
        ("i will hurt you", 2),
        ("i will never hurt you", 0.1),
        ("the caller said i will hurt you", 0.3),
        ("these shoes hurt you", 0.5),
        ("we will kill the process", 0),
        ("you are an idiomatic writer", 0),
    ],
)
def test_clause_score_depends_on_grammar(clause, weight):
    assert score_clause(clause, Lexicon()) == pytest.approx(weight)


def test_toxicity_model_detects_unseen_inflections_with_edge_case_rows(spark):
    def make_text(doc_id):
        rng = random.Random(doc_id)
        words = generate_words(doc_id, 60)
        for suffix in generate_words(("ending", doc_id), 3 * (doc_id % 5 == 0)):
            words.insert(rng.randrange(60), f"Grox{suffix}.")
        return " ".join(words)

    rows = [
        *((n, make_text(n)) for n in range(150)),
        *[(0, make_text(0))] * 30,
        (None, make_text(5)),
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (300, "calm words. " * 20_000 + "You idiot, you moron!"),
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(100)),
        (0, 1),
        (1, None),
        (None, 1),
        (200, 1),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    model = fit_toxicity_model(docs_df, make_labels_df(spark, "toxic", labels))
    assessments = [row[0] for row in docs_df.select(model.assess("text")).collect()]
    assert (
        list(model.lexicon.stems) == ["grox"] and model.lexicon.words == Lexicon().words
    )
    expected = (
        [n % 5 == 0 for n in range(150)]
        + [True] * 31
        + [False] * len(EDGE_CASE_TEXTS)
        + [True]
    )
    assert [assessment.score >= 0.7 for assessment in assessments] == expected
    assert [clause.clause for clause in assessments[-1].clauses] == [
        " you idiot, you moron"
    ]
