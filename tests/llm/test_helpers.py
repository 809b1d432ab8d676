"""Tests for tokenization, tiling, connected components and scratch storage."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pointmill.llm.arrays import iter_slices
from pointmill.llm.components import connected_components
from pointmill.llm.scratch import STEP_SETTINGS, scratch
from pointmill.llm.tiles import CORE, RIM, VISITOR, replicate_to_tiles
from pointmill.llm.words import TokenizedTexts
from tests.llm.corpora import find_connected_components, table, tokenize
from tests.plans import recorded_plans


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbÉé\x00 \t\n\x0b ", max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(
        pa.array(["skipped", *texts], pa.string())[1:], fold_case=True
    )
    assert tokenized.counts.tolist() == [len(tokenize(text)) for text in texts]
    expected_words = [word for text in texts for word in tokenize(text)]
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(expected_words))
        == len(set(hashes))
        == len(set(zip(expected_words, hashes)))
    )


def test_long_word_hash_depends_on_every_byte():
    texts = ["a" * position + "b" + "a" * (200 - position) for position in range(201)]
    assert len(set(TokenizedTexts(pa.array(texts)).hashes())) == 201


def test_slices_cover_all_rows_once():
    column = pa.array(["aaaa", None, "bbbbbbbbbbbb", "", "c", "dd"])
    assert list(iter_slices(column, 8)) == [slice(0, 3), slice(3, 6)]
    assert list(iter_slices(column[:0])) == []


def test_each_required_pair_appears_in_exactly_one_tile(spark):
    roles = dict(enumerate([CORE] * 20 + [RIM] * 15 + [VISITOR] * 12))
    members_df = table(spark, roles.items(), node=pa.int64(), role=pa.int32())
    with_counts_df = members_df.selectExpr(
        "*", "20 AS n_core", "15 AS n_rim", "12 AS n_visitors"
    )
    tiles = defaultdict(list)
    for row in replicate_to_tiles(with_counts_df, block_size=6).collect():
        tiles[row.left_block, row.right_block].append(row)

    pair_counts = Counter()
    for rows in tiles.values():
        tile_pairs = [
            (a.node, b.node) for a in rows if a.on_left for b in rows if b.on_right
        ]
        pair_counts.update(
            {tuple(sorted(pair)) for pair in tile_pairs if pair[0] != pair[1]}
        )
    excluded_role_pairs = {(CORE, CORE), (VISITOR, VISITOR)}
    expected_pairs = [
        (a, b)
        for a, b in combinations(roles, 2)
        if (roles[a], roles[b]) not in excluded_role_pairs
    ]
    assert pair_counts == Counter(expected_pairs)
    assert max(map(len, tiles.values())) < 24


def test_finds_connected_components_when_edges_span_multiple_tasks(spark):
    nodes = random.Random(1).sample(range(-500, 500), 300)
    path_edges = list(pairwise(nodes[:120]))
    star_edges = [(nodes[120], node) for node in nodes[121:250]]
    edges = [
        *path_edges,
        *star_edges,
        *zip(nodes[250::2], nodes[251::2]),
        (nodes[0], nodes[0]),
        path_edges[0],
    ]
    with scratch(spark) as store:
        edges_df = table(spark, edges, one=pa.int64(), other=pa.int64())
        actual = connected_components(edges_df, store, links_per_task=100).collect()
    expected = find_connected_components(nodes, edges)
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_scratch_writes_to_shared_directory_and_cleans_up(spark, configure):
    conf_key = "spark.sql.adaptive.skewJoin.enabled"
    configure(conf_key, "false")
    with scratch(spark) as store:
        part_path = Path(store(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert (
            part_path.exists() and spark.conf.get(conf_key) == STEP_SETTINGS[conf_key]
        )
    assert part_path.parents[2].exists() and not part_path.parents[1].exists()
    assert spark.conf.get(conf_key) == "false"


def test_join_with_materialised_aggregate_splits_skewed_partition(
    spark, configure, as_on_a_cluster
):
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id % 2 * id AS key", "hash(id) AS rest"
    )
    with recorded_plans(spark) as plans, scratch(spark) as store:
        store(skewed_df.join(store(skewed_df.groupBy("key").count()), "key"))
    assert "skew=true" in plans[0]
