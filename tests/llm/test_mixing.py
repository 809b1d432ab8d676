"""Tests for source mixing: target sizes, epochs and weighted sampling."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pointmill.llm import mixing, queries
from tests.compare import assert_same_rows, sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_clashing_columns, tokenize
from tests.plans import get_query_plan


def compute_redistributed_targets(sizes):
    """Split a 150% budget by weights 3, 1, 2, redistributing any excess over 2x a source's size."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def make_source_documents_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def assert_meets_targets(plan_rows, input_rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = defaultdict(int)
    for _, text, source in input_rows:
        sizes[source] += len(tokenize(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(tokenize(text)))
    targets = compute_redistributed_targets(sizes)
    docs_by_id = {doc_id: fields for doc_id, *fields in input_rows}
    assert len(plan_rows) == len(input_rows)
    for row in plan_rows:
        text, source = docs_by_id[row.doc_id]
        assert (row.size, row.source_size) == (len(tokenize(text)), sizes[source])
        assert row.target == pytest.approx(targets[source])
        epochs = targets[source] // max(sizes[source], 1)
        assert row.taken in (epochs * row.size, min(epochs + 1, 2) * row.size)
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_source_mix_job_meets_targets(spark, sample_book):
    sample_docs = pq.read_table(
        f"{sample_book}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    assert_meets_targets(
        queries.source_mix(spark, sample_book).collect(), sorted_rows(sample_docs)
    )


def test_mix_meets_targets_with_edge_case_rows_and_skewed_source(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    sources = ["hot"] * 5 + ["Z", "a", "", "～", "🙂", None]
    rows = [(n, "word " * rng.randrange(40), rng.choice(sources)) for n in range(600)]
    rows += [(1_000 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(2_000, None, "silent"), *[(None, "one two three", "copies")] * 400]
    docs_df = with_clashing_columns(make_source_documents_df(spark, rows))
    mix_config = queries.build_mix_config(docs_df)
    assert_meets_targets(mixing.plan_mix(docs_df, **mix_config).collect(), rows)

    mixed_df = mixing.mix_sources(docs_df, **mix_config)
    assert mixed_df.columns == docs_df.columns
    sampled_size = sum(
        len(tokenize(row.text)) for row in mixed_df.filter("copies = 'mine'").collect()
    )
    assert sampled_size == pytest.approx(
        1.5 * sum(len(tokenize(text)) for _, text, _ in rows), rel=0.01
    )


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "IF(id < 9, 'unlisted', 'web') AS source"
    )
    weights_df = table(
        spark, [("web", 1.0), ("gone", 5.0)], source=pa.string(), weight=pa.float64()
    )
    quality = F.get(F.lit([1.0, 4.0, 0.0, None]), (F.col("doc_id") % 4).cast("int"))
    mix_config = {
        "size": F.lit(10),
        "quality": quality,
        "budget_share": 0.05,
        "max_epochs": 2,
    }
    plan_df = mixing.plan_mix(docs_df, weights_df, **mix_config)
    sampled_ids = [row.doc_id for row in plan_df.filter("copies > 0").collect()]
    counts_by_quality = Counter(doc_id % 4 for doc_id in sampled_ids)
    assert (
        len(sampled_ids) == 1_000
        and min(sampled_ids) >= 9
        and set(counts_by_quality) == {0, 1}
    )
    assert counts_by_quality[1] / counts_by_quality[0] == pytest.approx(3.8, rel=0.2)
    assert_same_rows(
        mixing.plan_mix(docs_df.repartition(5), weights_df, **mix_config), plan_df
    )


def test_mix_matches_plan_without_shuffling_text(spark, sample_book, as_on_a_cluster):
    docs_df = queries.read_table(spark, sample_book, "documents")
    mix_config = queries.build_mix_config(docs_df)
    planned_copies = {
        row.doc_id: row.copies
        for row in mixing.plan_mix(docs_df, **mix_config).collect()
    }
    mixed_df = mixing.mix_sources(docs_df, **mix_config)
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(planned_copies)
    query_plan = get_query_plan(mixed_df.select("*"), "simple")
    assert "partitioning" not in query_plan and query_plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_rows_tied_at_cutoff_remain_distinct(
    spark, as_on_a_cluster, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rows = [
        (1, "web", "a", None),
        (1, "web", None, "a"),
        (1, "web", "a", "a"),
        (1, "web", "", ""),
    ]
    string_cols = dict.fromkeys(["source", "title", "author"], pa.string())
    docs_df = table(spark, rows, doc_id=pa.int64(), **string_cols)
    weights_df = table(spark, [("web", 1.0)], source=pa.string(), weight=pa.float64())
    mix_config = {
        "size": F.lit(10),
        "quality": F.lit(1),
        "budget_share": 1.5,
        "max_epochs": 2,
    }
    row_counts = Counter(
        map(tuple, mixing.mix_sources(docs_df, weights_df, **mix_config).collect())
    )
    assert set(row_counts) == set(rows) and sorted(row_counts.values()) == [1, 1, 2, 2]


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_source_documents_df(spark, [])
    assert mixing.mix_sources(docs_df, **queries.build_mix_config(docs_df)).isEmpty()
