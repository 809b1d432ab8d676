"""Tests for chaining and alignment against brute force, and for repeated passage removal."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pointmill.llm import alignment, brackets, parcels, passages, queries
from pointmill.llm.alignment import Anchor, align_chain, chain_anchors, find_minimizers
from pointmill.llm.passages import find_repeated_passages, remove_repeated_passages
from pointmill.llm.scratch import scratch
from pointmill.llm.seeds import REPEAT_DTYPE, find_repeated_seeds
from pointmill.session import get_shuffle_partitions
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_clashing_columns,
    tokenize,
)
from tests.plans import measure_shuffle_bytes


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def build_ngram_index(texts, ngram_size):
    index = defaultdict(set)
    for doc_id, text in texts.items():
        words = tokenize(text)
        for start in range(len(words) - ngram_size + 1):
            index[hash(tuple(words[start : start + ngram_size]))].add(doc_id)
    return index


def test_best_chain_score_matches_brute_force():
    def gap_score(a, b):
        gaps = b.start - a.start - a.length, b.source_start - a.source_start - a.length
        return -0.1 * sum(gaps) if min(gaps) >= 0 else -np.inf

    rng = random.Random(1)
    for _ in range(100):
        positions = [(rng.randrange(200), rng.randrange(200)) for _ in range(25)]
        anchors = sorted({Anchor(*pos, rng.randint(1, 12)) for pos in positions})
        best_scores = {}
        for anchor in anchors:
            best_scores[anchor] = anchor.length + max(
                [0, *(best_scores[a] + gap_score(a, anchor) for a in best_scores)]
            )
        chains = chain_anchors(anchors, gap_cost=0.1)
        score = sum(a.length for a in chains[0]) + sum(
            gap_score(*pair) for pair in pairwise(chains[0])
        )
        assert score == pytest.approx(max(best_scores.values()))
        assert sorted(anchor for chain in chains for anchor in chain) == anchors


def test_alignment_edit_count_matches_edit_distance():
    rng = random.Random(2)
    for _ in range(50):
        source = list(range(120))
        text = source.copy()
        for pos in range(100, 15, -12):
            text[pos : pos + rng.randint(0, 1)] = [-1] * rng.randint(0, 1)
        chain = [Anchor(2, 2, 6), Anchor(len(text) - 10, 110, 6)]
        (passage,) = align_chain(text, source, chain, min_identity=0.8, max_edits=6)
        assert passage == (0, len(text), 0, 120, edit_distance(text, source))


def test_alignment_skips_diagonal_search_for_unrelated_ends(monkeypatch):
    calls = []
    original_slide = alignment._DirectionalAligner._slide
    monkeypatch.setattr(
        alignment._DirectionalAligner,
        "_slide",
        lambda *args: calls.append(args) or original_slide(*args),
    )
    source = list(range(160))
    text = [-1] * 50 + source[50:110] + [-1] * 50
    assert [*align_chain(text, source, [Anchor(50, 50, 60)], 0.8, 6)] == [
        (50, 110, 50, 110, 0)
    ]
    assert len(calls) == 2


def test_screening_keeps_edited_passages_and_drops_short_matches():
    rng = random.Random(4)
    config = passages.PassageSearchConfig()

    def passes_screening(words, source):
        text = rng.randbytes(30) + bytes(words) + rng.randbytes(30)
        sketch = passages._Sketch(text, [], config.min_core, config)
        return bool(sketch.screen([{"words": source, "hits": b""}], is_whole=True))

    for _ in range(500):
        source = rng.randbytes(250)
        words = list(source[100:150])
        for pos in rng.sample(range(10, 50), 10):
            words[pos] ^= 1
        assert passes_screening(words, source) and not passes_screening(
            source[100:120], source
        )


@pytest.mark.parametrize("alphabet", [1, 2, 1000])
def test_minimizers_cover_every_window_and_stay_sparse_on_repetitive_input(alphabet):
    hashes = np.random.default_rng(1).integers(0, alphabet, 3_000).astype(np.uint64)
    positions, _ = find_minimizers(
        hashes, np.array([0, 3_000]), seed_words=6, window=12
    )
    assert np.diff([-1, *positions, 2_995]).max() <= 12 and len(positions) < 600


def test_removes_only_repeated_passages(spark, as_on_a_cluster):
    passage = generate_words("passage", 90)
    short = generate_words("short", 49)
    fuzzy = (
        passage[:20]
        + ["changed"]
        + passage[21:50]
        + ["added"]
        + passage[50:70]
        + passage[71:]
    )
    parts = [generate_words(("part", i), 20) for i in range(4)]
    combined = [word for part in parts for word in part]
    bodies = {
        **dict(enumerate([*parts, *(a[-10:] + b[:10] for a, b in pairwise(parts))])),
        **{
            10: passage,
            11: [word.title() for word in passage],
            12: fuzzy,
            13: passage[5:55],
        },
        **{
            20: short,
            21: short,
            22: generate_words("twice", 60) * 2,
            30: combined,
            31: combined,
        },
        **{40: ["ha"] * 200, 41: ["ha"] * 200},
        **dict.fromkeys(range(100, 300), passage),
    }

    def make_text(doc_id, body):
        return " ".join([f"Before{doc_id}\n", *body, f"after{doc_id} "])

    docs_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id, words)) for doc_id, words in bodies.items()]
    )
    rows_by_id = {
        row.doc_id: row for row in remove_repeated_passages(docs_df).collect()
    }
    for doc_id, body in bodies.items():
        is_duplicate = doc_id in (11, 12, 13, 31, 41) or doc_id >= 100
        assert rows_by_id[doc_id].text == make_text(
            doc_id, [] if is_duplicate else body
        )
        assert rows_by_id[doc_id].removed_words == is_duplicate * len(body)
    assert (
        rows_by_id[12].passages == [(1, 91, 10, 1, 91, 3)]
        and len(rows_by_id[41].passages) <= 8
    )


def removed_words(spark, bodies):
    rows = [
        (n, " ".join([f"before{n}", *words, f"after{n}"]))
        for n, words in enumerate(bodies)
    ]
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows))
    return [row.removed_words for row in deduped_df.orderBy("doc_id").collect()]


def replace_words_at(words, positions):
    # The edits are synthetic test data.
    return [
        f"changed{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def test_removes_densely_edited_passages(spark):
    cases = [(60, range(6, 60, step)) for step in (12, 8, 6)]
    cases += [(99, range(4, 99, 5)), (50, range(4, 44, 4)[:6]), (50, (2, 47))]
    cases += [(50, (4, 5, 6, 7, 8, 13, 14, 15, 16, 17))]
    bodies, expected = [], []
    for i, (length, positions) in enumerate(cases * 5):
        passage = generate_words(("edited", i), length)
        bodies += [passage, replace_words_at(passage, positions)]
        expected += [0, length]
    assert removed_words(spark, bodies) == expected


def test_removes_entire_duplicate_when_earlier_documents_quote_its_parts(spark):
    passage_a = generate_words("quoted", 80)
    passage_b = generate_words("overlapped", 90)
    bodies = [
        *[passage_a[:48], passage_a[32:]] * 6,
        passage_a,
        replace_words_at(passage_a, [40]),
    ]
    bodies += [
        passage_b[:60],
        passage_b[45:],
        passage_b,
        passage_b,
        replace_words_at(passage_b, [55, 70]),
    ]
    assert removed_words(spark, bodies) == [*[0] * 13, 80, 0, 0, 60, 90, 90]


def test_repeated_seeds_include_first_occurrence_and_count(spark):
    rng = random.Random(3)
    texts = {
        n: rng.choices("abcdefghijkl", k=rng.randrange(300)) for n in range(30, -30, -1)
    }
    positions_by_seed = defaultdict(list)
    for n, words in sorted(texts.items()):
        for start in range(len(words) - 3):
            positions_by_seed[tuple(words[start : start + 4])].append((n, start))
    expected = [
        (*pos, *positions[0], len(positions))
        for positions in positions_by_seed.values()
        for pos in positions
    ]

    docs_df = make_documents_df(
        spark, [(n, " ".join(words)) for n, words in texts.items()]
    )
    with scratch(spark) as store:
        packed = find_repeated_seeds(
            docs_df.toDF("id", "text").repartition(3), 0, 4, 1, store
        ).toArrow()
    parts = (
        part
        for _, parts in parcels.unpack(packed.to_batches(), REPEAT_DTYPE)
        for part in parts
    )
    actual = parcels.concat_records(parts)[
        ["id", "start", "source_id", "source_start", "count"]
    ].tolist()
    actual, expected = (
        sorted(row for row in rows if row[0] > row[2]) for rows in (actual, expected)
    )
    assert expected and actual == expected


def test_small_corpus_uses_one_bucket_per_shuffle_partition(spark):
    docs_df = make_documents_df(
        spark, [(n, " ".join(generate_words("copied", 10))) for n in range(100)]
    )
    with scratch(spark) as store:
        packed_df = find_repeated_seeds(
            docs_df.toDF("id", "text"), 100 * 10, 4, 1, store
        )
        assert packed_df.select("bucket").distinct().count() == get_shuffle_partitions(
            spark
        )


def test_shuffle_bytes_per_word_are_bounded(spark, as_on_a_cluster):
    docs_df = make_documents_df(
        spark, [(n, " ".join(generate_words(("unique", n), 1_000))) for n in range(200)]
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: find_repeated_passages(docs_df))
        < 20 * 200 * 1_000
    )


def test_chunked_processing_matches_single_pass(spark, monkeypatch):
    passage = generate_words("in shifts", 80)
    bodies = [
        *[passage[:48], passage[32:]] * 2,
        passage,
        *(replace_words_at(passage, [pos]) for pos in (9, 40, 70)),
    ]
    docs_df = make_documents_df(
        spark, [(n, " ".join(words)) for n, words in enumerate(bodies)]
    )
    single_pass_rows = sorted(find_repeated_passages(docs_df).collect())
    monkeypatch.setattr(passages, "_MIN_SHIFT_WORDS", 1_500)
    monkeypatch.setattr(passages, "_OCCURRENCES_PER_PART", 2)
    assert sorted(find_repeated_passages(docs_df).collect()) == single_pass_rows
    assert {row.doc_id for row in single_pass_rows} == {5, 6, 7}


def test_frequent_passage_near_frequent_lines_avoids_quadratic_shuffle(
    spark, as_on_a_cluster
):
    passage = generate_words("frequent", 100)

    def measure_bytes_per_word(num_copies):
        lines = [generate_words(("line", i), 8) for i in range(num_copies // 10)]
        bodies = [*lines * 2 * num_copies]
        bodies += [
            passage + generate_words(("gap", n), 15) + lines[n // 10]
            for n in range(num_copies)
        ]
        removed = []
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: removed.extend(removed_words(spark, bodies))
        )
        assert (
            not any(removed[: 1 - num_copies]) and min(removed[1 - num_copies :]) == 100
        )
        return shuffle_bytes / sum(map(len, bodies))

    assert measure_bytes_per_word(160) < measure_bytes_per_word(40)


def test_finds_passages_of_frequent_lines_despite_many_near_misses(spark):
    first, middle, last = (generate_words(("frequent line", i), 20) for i in range(3))
    gapped = [*first, *"123456", *middle, *"654321", *last, *first[:5]]
    bodies = [first + [f"gap{n}-{pos}" for pos in range(20)] + last for n in range(70)]
    bodies += [middle] * 70 + [[*first, "one", *middle, "one", *last], gapped]
    bodies += [[*first, "two", *middle, "two", *last]]
    bodies += [["ha"] * 20] * 10 + [["ha"] * 60, ["ha"] * 400]
    removed = removed_words(spark, bodies)
    assert removed == [*[0] * 141, 72, 62, *[0] * 11, 400]


def test_brackets_cover_all_seed_pairs_spanning_marked_positions():
    rng = np.random.default_rng(5)
    positions = np.sort(rng.choice(600, 250, replace=False))
    seeds = np.zeros(len(positions), passages._SHARED_SEED_DTYPE)
    seeds["seed"], seeds["start"] = (
        positions + rng.integers(-3, 3, 60)[positions // 10] * 1000,
        positions,
    )
    is_marked = rng.random(600) < 0.01
    actual = set()
    for batch in brackets.between(
        seeds, np.zeros_like(positions), positions, is_marked, range(46, 71)
    ):
        for row in batch.to_pylist():
            near, far = (
                row[f"{end}_base"]
                + brackets.find_set_bits(np.array([row[f"{end}_seeds"]]))[1]
                for end in ("near", "far")
            )
            assert is_marked[near[0] : far[-1] + 1].any() and {*near, *far} <= {
                *positions
            }
            actual |= {(a, b) for a in near for b in far}
    candidate_pairs = (
        (a, b) for a in positions for b in positions if 46 <= b - a <= 70
    )
    expected = {(a, b) for a, b in candidate_pairs if is_marked[a : b + 1].any()}
    assert expected and expected <= actual


def test_shuffles_excerpts_instead_of_full_source(spark, as_on_a_cluster):
    source = generate_words("much quoted", 100_000)
    bodies = [source, *(source[start : start + 15] for start in range(0, 100_000, 500))]
    docs_df = make_documents_df(
        spark, [(n, " ".join(words)) for n, words in enumerate(bodies)]
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: find_repeated_passages(docs_df))
        < 25 * len(source)
    )


def test_screening_drops_source_when_gap_exceeds_max_edits():
    config = passages.PassageSearchConfig()

    def passes_screening(gap):
        sketch = passages._Sketch(
            b"a" * 40 + b"x" * gap + b"b" * 40, [], config.min_words, config
        )
        source = {"words": b"a" * 40 + b"y" * gap + b"b" * 40, "hits": b""}
        return bool(sketch.screen([source], is_whole=True))

    assert passes_screening(config.max_edits) and not passes_screening(
        config.max_edits + 1
    )


def spy_on_calls(monkeypatch, target, name):
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(target, name, lambda *args: calls.append(1) or original(*args))
    return calls


def make_matched_document(doc_id, words, source, dtype):
    """Build a document with one source excerpt and a seed hit on its first four words."""
    texts = pa.array([" ".join(words), " ".join(source)])
    doc_hashes, source_hashes = passages._pack_word_hashes(dtype, texts).to_pylist()
    hits = np.array([0, 0, 4, passages._UNCHAINED], np.int32).tobytes()
    excerpt = {
        "source_id": -1,
        "offset": 0,
        "end": len(source),
        "hits": hits,
        "words": source_hashes,
    }
    return {
        "id": doc_id,
        "shared": b"",
        "cut": [[0, 0]],
        "words": doc_hashes,
        "excerpts": [excerpt],
    }


def test_batch_comparison_is_vectorized_and_keeps_sources_per_document(monkeypatch):
    texts = [generate_words(("in a batch", n), 60) for n in range(200)]
    config = passages.PassageSearchConfig()
    sources = [
        text if n % 2 else text[:4] + texts[n + 1] for n, text in enumerate(texts)
    ]

    def make_batches(dtype):
        docs = [
            make_matched_document(n, *pair, dtype)
            for n, pair in enumerate(zip(texts, sources))
        ]
        return [pa.RecordBatch.from_pylist(docs)]

    calls = spy_on_calls(monkeypatch, passages, "hash_runs")
    (screened,) = passages._screen_batches(
        config, config.min_core, True, make_batches(np.uint8)
    )
    (aligned,) = passages._align_batches(
        config, config.min_core, 1, make_batches(np.uint64)
    )
    assert screened["id"].to_pylist() == [*range(1, 200, 2)]
    assert [spans[1:] for spans in aligned["cut"].to_pylist()] == [[], [[0, 60]]] * 100
    assert len(calls) < 10


def test_long_near_miss_is_not_realigned_from_each_seed(monkeypatch):
    calls = spy_on_calls(monkeypatch, alignment._DirectionalAligner, "_edit")
    config = passages.PassageSearchConfig()

    def count_edit_calls(length):
        source = [f"word{pos}" for pos in range(length)]
        words = replace_words_at(
            source, {pos for pos in range(length) if pos % 42 in range(12, 42, 3)}
        )
        doc = make_matched_document(1, words, source, np.uint64)
        hits = [(pos, pos, 12, passages._UNCHAINED) for pos in range(0, length, 42)]
        doc["excerpts"][0]["hits"] = np.array(hits, np.int32).tobytes()
        calls.clear()
        (aligned,) = passages._align_batches(
            config, config.min_core, 1, [pa.RecordBatch.from_pylist([doc])]
        )
        assert aligned["passages"].to_pylist() == [[]]
        return len(calls)

    assert count_edit_calls(42 * 40) < 5 * count_edit_calls(42 * 10)


def test_reread_finds_passages_without_materializing_texts(spark):
    passage = generate_words("read again", 70)
    texts = [passage, replace_words_at(passage, [30]), generate_words("read once", 70)]
    docs_df = make_documents_df(
        spark, [*enumerate(map(" ".join, texts)), (3, None), (None, "no id")]
    )
    assert find_repeated_passages(docs_df, reread=True).collect() == [
        (1, 0, 70, 0, 0, 70, 1)
    ]
    stored_dfs = []
    passages._build_corpus(docs_df, "doc_id", "text", True, stored_dfs.append)
    assert [df.columns for df in stored_dfs] == [["id", "text_key", "sketch"]]


def test_passage_removal_returns_all_edge_case_rows(spark):
    shared_text = " ".join(generate_words("long", 99_000))
    rows = [*enumerate(EDGE_CASE_TEXTS * 2), (None, shared_text)]
    rows += [(50, shared_text), (51, shared_text), (51, shared_text), (51, None)]
    deduped_df = remove_repeated_passages(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    expected = [
        (n, "", 99_000) if (n, text) == (51, shared_text) else (n, text, 0)
        for n, text in rows
    ]
    actual = (
        deduped_df.filter("id = 'mine'")
        .select("doc_id", "text", "removed_words")
        .collect()
    )
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_empty_result(spark):
    assert find_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_job_deduplicates_long_ngrams_and_leaves_unique_documents_unchanged(
    spark, sample_book
):
    docs = pq.read_table(f"{sample_book}/documents.parquet").to_pylist()
    before = {doc["doc_id"]: doc["text"] for doc in docs}
    after = dict(
        queries.repeated_passages(spark, sample_book).select("doc_id", "text").collect()
    )
    duplicate_ids = {
        doc_id
        for ids in build_ngram_index(before, 50).values()
        for doc_id in ids - {min(ids)}
    }
    overlapping_ids = {
        doc_id
        for ids in build_ngram_index(before, 14).values()
        for doc_id in ids - {min(ids)}
    }
    assert (
        duplicate_ids
        and duplicate_ids
        <= {doc_id for doc_id in before if after[doc_id] != before[doc_id]}
        <= overlapping_ids
    )
    assert all(len(ids) == 1 for ids in build_ngram_index(after, 50).values())
