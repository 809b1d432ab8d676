"""Tests for license scanning against a brute-force reference. All notices are synthetic."""

import random
import re

import pyarrow.parquet as pq

from pointmill.llm import queries
from pointmill.llm.license_rules import BASE_RULES, RULES, Evidence, Rule
from pointmill.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    with_clashing_columns,
)
from tests.plans import get_query_plan

NOTICES = {
    "Released under the MIT License.": {"mit"},
    "SPDX-License-Identifier: GPL-2.0-or-later": {"gpl-2-or-later"},
    "the GNU Lesser General Public License, version 2.1": {"lgpl-2.1"},
    "GNU Affero General Public License v3.0 (AGPLv3)": {"agpl-3"},
    "GNU General Public License as published by the Free Software Foundation; either version 3 of "
    "the License, or (at your option) any later version": {"gpl-3-or-later"},
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": {"cc-by-nc-nd"},
    "Creative Commons Attribution-ShareAlike 4.0": {"cc-by-sa"},
    "CC BY-NC-SA 4.0": {"cc-by-nc", "cc-by-nc-sa"},
    "This is not licensed under the GNU General Public License.": set(),
    "It is no longer distributed under the MIT license": {"mit"},
    "a GPL-compatible tool": set(),
    "Tous droits réservés. Copyright (c) 2021": {"all-rights-reserved", "copyright"},
    "under the mit licenses; éunder the mit license": set(),
}


def tokenize_license_text(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def match_licenses_brute_force(text, rules=RULES):
    """Run every rule on the full text without keyword prefiltering and resolve overlaps pairwise."""
    normalised_text = "".join(f" {word}" for word in tokenize_license_text(text)) + " "
    matches = []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(f" (?:{rule.regex})(?= )", normalised_text):
            first_word = normalised_text.count(" ", 0, match.start())
            matches.append(
                (
                    first_word,
                    first_word + match[0].count(" ") - 1,
                    (-rule.evidence, rule_index),
                    rule,
                )
            )

    def is_subsumed_by(a, b):
        return b[0] <= a[0] and a[1] <= b[1] and (a[:2] != b[:2] or b[2] < a[2])

    def is_outranked_by(a, b):
        return b[0] <= a[1] and a[0] <= b[1] and b[3].evidence > a[3].evidence

    outermost = [a for a in matches if not any(is_subsumed_by(a, b) for b in matches)]
    top_ranked = [
        a for a in outermost if not any(is_outranked_by(a, b) for b in outermost)
    ]
    final_matches = [
        a for a in matches if a[3].label and (a[3].pinned or a in top_ranked)
    ]
    return sorted(
        (first_word, last_word, rule.label)
        for first_word, last_word, _, rule in final_matches
    )


def get_match_spans(row):
    return sorted(
        (match.first_word, match.last_word, match.label) for match in row.licenses
    )


def generate_matching_text(pattern, rng):
    """Generate a random string that matches the pattern, expanding innermost groups first."""
    pattern = pattern.replace("(?! (?:sa|nc|nd))", "").replace(r"[^\x20#]+", "thing")
    pattern = pattern.replace("[0-9]{2}", "19").replace("{0,2}", "?")
    pattern = re.sub(r"\[(.)[^]]*\]", r"\1", pattern)
    pattern = re.sub(r"([^()])\?", lambda match: rng.choice([match[1], ""]), pattern)
    while group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        choice = rng.choice(group[1].split("|") + [""] * len(group[2]))
        pattern = pattern[: group.start()] + choice + pattern[group.end() :]
    return rng.choice(pattern.split("|"))


def test_every_rule_match_contains_a_rule_keyword():
    rng = random.Random(1)
    assert len(RULES) > 200
    for rule in RULES:
        for example in {generate_matching_text(rule.regex, rng) for _ in range(60)}:
            assert re.fullmatch(rule.regex, example)
            assert set(example.split()) & set(rule.keywords.split()), (rule, example)


def test_scan_assigns_most_specific_label(spark):
    results = scan_licenses(make_documents_df(spark, enumerate(NOTICES))).collect()
    assert {
        row.text: {match.label for match in row.licenses} for row in results
    } == NOTICES


def test_scan_matches_brute_force_on_concatenated_notices(spark):
    rng = random.Random(2)
    examples = [generate_matching_text(rule.regex, rng) for rule in RULES * 3]
    examples += ["not licensed under the", "compatible with"] * 40
    rng.shuffle(examples)
    texts = [", ".join(examples[start::40]).title() for start in range(40)]
    for row in scan_licenses(make_documents_df(spark, enumerate(texts))).collect():
        assert get_match_spans(row) == match_licenses_brute_force(row.text)


def test_scan_breaks_ties_by_priority_then_rule_order(spark):
    rules = [
        Rule("weak", "b", "a b", Evidence.NAME),
        Rule("first", "b", "a b", Evidence.TAG),
        Rule("second", "b", "a b", Evidence.TAG),
        Rule("peer", "b", "b c", Evidence.TAG),
    ]
    (row,) = scan_licenses(
        make_documents_df(spark, [(1, "a b c")]), rules=rules
    ).collect()
    assert get_match_spans(row) == [(0, 1, "first"), (1, 2, "peer")]


def test_scan_preserves_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "CC BY-NC " * 20_000)] * 2]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    results = scan_licenses(docs_df).collect()
    assert [row.n_words for row in results] == [
        len(tokenize_license_text(text)) for _, text in rows
    ]
    assert [len(row.licenses) for row in results] == [0] * len(EDGE_CASE_TEXTS) + [
        20_000
    ] * 2
    assert {row.words for row in results} == {"mine"}
    assert scan_licenses(docs_df.limit(0)).isEmpty()


def test_job_finds_all_base_phrases_without_python_udfs_or_shuffles(spark, sample_book):
    result_df = queries.license_scan(spark, sample_book)
    assert not re.search("Exchange|Python|Arrow", get_query_plan(result_df, "simple"))
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    assert any(row.n_base for row in results_by_id.values())
    for doc in pq.read_table(f"{sample_book}/documents.parquet").to_pylist():
        words, row = tokenize_license_text(doc["text"]), results_by_id[doc["doc_id"]]
        base_matches = [
            (start, rule.label)
            for rule, phrase in ((rule, rule.pattern.split()) for rule in BASE_RULES)
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in base_matches]
        labels = sorted({label for _, label in base_matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(words),
            len(base_matches),
            *start_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
