"""Integration tests that run each corpus pipeline stage on the previous stage's output."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from pointmill.llm import pieces, queries
from pointmill.workspace import materialise
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns, tokenize


def test_stages_apply_in_sequence_with_edge_case_rows(spark, sample_book):
    sample_docs = pq.read_table(f"{sample_book}/documents.parquet")
    labels = pq.read_table(f"{sample_book}/labels.parquet").to_pylist()
    high_quality_ids, low_quality_ids = (
        {row["doc_id"] for row in labels if row["quality"] == label} for label in (1, 0)
    )
    long_docs = (doc for doc in sample_docs.to_pylist() if doc["n_chars"] > 999)
    base_doc = next(doc for doc in long_docs if doc["doc_id"] in high_quality_ids)
    edge_case_rows = [
        {"doc_id": 5_000 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_rows += [
        base_doc,
        {"text": base_doc["text"]},
        {"doc_id": 6_000, "text": base_doc["text"] + " more"},
    ]
    input_table = pa.concat_tables(
        [sample_docs, pa.Table.from_pylist(edge_case_rows, sample_docs.schema)]
    )
    docs_df = with_clashing_columns(spark.createDataFrame(input_table))

    input_columns, stage_outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialise(stage(spark, docs_df, sample_book))
        stage_outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }

    assert (
        len(high_quality_ids - set(id_counts["quality"]))
        <= 0.01 * len(high_quality_ids)
        and 5_000 not in id_counts["quality"]
    )
    assert len(low_quality_ids & set(id_counts["quality"])) <= 0.1 * len(
        low_quality_ids
    )
    assert (
        id_counts["quality"][base_doc["doc_id"]] == 2
        and max(id_counts["near_duplicates"].values()) == 1
    )
    assert (
        6_000 in id_counts["quality"] - id_counts["near_duplicates"]
        and None in id_counts["repeated_passages"]
    )

    original_texts = {row.doc_id: row.text for row in stage_outputs["near_duplicates"]}
    trimmed_rows = [
        row
        for row in stage_outputs["repeated_passages"]
        if row.text != original_texts[row.doc_id]
    ]
    assert trimmed_rows and all(
        row.n_chars == len(row.text) < len(original_texts[row.doc_id])
        for row in trimmed_rows
    )
    assert {row.removed_words for row in stage_outputs["repeated_passages"]} == {"mine"}

    words_before_mix, words_after_mix = (
        sum(len(tokenize(row.text)) for row in stage_outputs[name])
        for name in ("repeated_passages", "source_mix")
    )
    assert 1.48 < words_after_mix / words_before_mix < 1.52 and set(
        id_counts["source_mix"].values()
    ) == {1, 2}
    decoded_df = docs_df.select(
        "doc_id", pieces.decode("piece_ids", queries.load_vocabulary())
    )
    assert Counter(decoded_df.collect()) == Counter(
        row[:2] for row in stage_outputs["source_mix"]
    )


def test_pipeline_handles_empty_corpus(spark, small_book, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{small_book}/{name}")[:0], tmp_path / name)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "piece_ids" in result_df.columns
