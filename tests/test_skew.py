"""Test that skew handling distributes large policies across tasks without changing results."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pointmill.catalog import JOBS
from pointmill.operators import lanes, skew
from pointmill.operators.lanes import JoinKeyStats
from pointmill.operators.policy_facts import PolicyFacts
from tests import books
from tests.compare import assert_meets_specification, assert_same_rows
from tests.plans import get_query_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

MASTER_POLNO = 0


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which the master policy holds a third of the rows."""
    ids_df = spark.range(30_000, numPartitions=32)
    return ids_df.selectExpr("IF(id % 3 = 0, 0, id div 4 + 1) AS polno", "id")


@pytest.fixture
def facts(spark):
    return spark.range(8_000).selectExpr("id div 4 * 2 AS polno", "id AS fact")


def get_largest_task_share(df):
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_size_estimates_include_only_large_policies(rows):
    assert skew.estimate_large_policy_sizes(rows) == {
        MASTER_POLNO: pytest.approx(10_000, rel=0.4)
    }


@pytest.mark.parametrize(
    ("polno", "limit", "large_rows"),
    [
        pytest.param("id div 4", 100_000, 0, id="none"),
        pytest.param("polno", 100_000, 10_000, id="one"),
        pytest.param("id % 6", 100_000, 0, id="too many to name, within the limit"),
        pytest.param("id % 6", 1_000, 30_000, id="too many to name, beyond the limit"),
    ],
)
def test_split_isolates_large_policies_and_preserves_all_rows(
    rows, monkeypatch, polno, limit, large_rows
):
    monkeypatch.setattr(skew, "MAX_NAMED_POLICIES", 3)
    rows = rows.withColumn("polno", F.expr(f"IF(id = 1, NULL, {polno})"))
    regular_df, large_df = skew.split_by_policy_size(rows, limit)
    assert large_df.count() == large_rows
    assert_same_rows(regular_df.union(large_df), rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("sizes", [None, {}, {1: 900, 2: 3, 10**12: 900}])
def test_skew_join_matches_plain_join_regardless_of_size_estimates(
    rows, facts, how, sizes
):
    assert_same_rows(
        skew.skew_join(rows, facts, how, sizes), rows.join(facts, "polno", how)
    )


def test_skew_join_rejects_full_outer_join(rows, facts):
    with pytest.raises(ValueError, match="cannot be spread"):
        skew.skew_join(rows, facts, "full")


@pytest.mark.parametrize(
    "kept", [["polno", "id"], ["polno"]], ids=["different rows", "copies"]
)
def test_skew_join_distributes_hot_key_across_tasks(rows, facts, kept):
    rows = rows.select(kept)
    facts = facts.filter("fact % 4 = 0")
    assert get_largest_task_share(rows.join(facts, "polno", "left")) > 0.33
    assert get_largest_task_share(skew.skew_join(rows, facts, "left")) < 0.2


def test_row_salt_is_independent_of_row_order(rows):
    reversed_df = rows.sortWithinPartitions(F.desc("id"))
    salted_dfs = (
        df.withColumn("key", lanes.row_salt(df)) for df in (rows, reversed_df)
    )
    assert_same_rows(*salted_dfs)


def test_salted_join_handles_skew_on_either_side(spark):
    def make_join_input(id_col, *row_counts):
        polnos = F.flatten(
            F.array(*(F.array_repeat(F.lit(p), n) for p, n in enumerate(row_counts)))
        )
        return spark.range(1).select(F.posexplode(polnos).alias(id_col, "polno"))

    left_df = make_join_input("l", 2, 6_000, 0, 900, 1, 3)
    right_df = make_join_input("r", 6_000, 2, 900, 0, 0, 2)
    # Policy 5's size is overestimated, so most of its salt buckets have no right-side row.
    size_estimates = {
        0: (2, 6_000),
        1: (6_000, 2),
        2: (1, 900),
        3: (900, 1),
        5: (3, 900),
    }
    key_stats = [
        JoinKeyStats((polno,), *counts) for polno, counts in size_estimates.items()
    ]
    joined_df = lanes.salted_join(left_df, right_df, ["polno"], "left", key_stats)
    assert_same_rows(joined_df, left_df.join(right_df, "polno", "left"))
    assert get_largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize("limit", [8_000, 7_999])
def test_facts_are_broadcast_only_within_row_limit(rows, facts, limit):
    joined_df = skew.broadcast_or_skew_join(rows, facts, "left", max_broadcast=limit)
    broadcast_inputs = re.findall(
        r"BroadcastExchange\nInput \[\d+\]: (.*)", get_query_plan(joined_df)
    )
    assert any("fact" in columns for columns in broadcast_inputs) == (limit == 8_000)
    assert_same_rows(joined_df, rows.join(facts, "polno", "left"))


def test_lookups_are_broadcast_only_within_size_limit(spark, rows, facts, tmp_path):
    facts.write.parquet(str(tmp_path / "facts"))
    lookup_df = spark.read.parquet(str(tmp_path / "facts"))
    assert "Broadcast" in get_query_plan(
        rows.join(skew.broadcast_if_small(lookup_df), "polno")
    )
    assert "Broadcast" not in get_query_plan(
        rows.join(skew.broadcast_if_small(lookup_df, 1_000), "polno")
    )
    oversized_df = spark.range(10**15).toDF("polno")
    assert skew.broadcast_if_small(oversized_df) is oversized_df


def test_rows_are_repeated_exactly_across_block_boundaries(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    block_size = skew.COPIES_PER_BLOCK
    repeat_counts = [1, 2, block_size - 1, block_size, block_size + 1, 40 * block_size]
    weighted_df = (
        spark.range(1)
        .select(F.explode(F.lit(repeat_counts)).alias("n"))
        .selectExpr("n", "n AS k")
    )
    repeated_df = skew.repeat_rows(weighted_df, "n", redistribute=True)
    assert dict(repeated_df.groupBy("k").count().collect()) == {
        n: n for n in repeat_counts
    }
    assert get_largest_task_share(repeated_df) < 0.3


@pytest.mark.parametrize(
    "plans",
    [
        pytest.param({"R1LD": 5, "CM01": 8, "HI01": 1_500}, id="pairs"),
        pytest.param({"R7PD": 1_500, "R7SD": 40}, id="protection"),
        pytest.param({"R7PD": 40, "R7SD": 1_500}, id="savings"),
    ],
)
def test_small_input_with_high_fanout_is_distributed_across_tasks(
    spark, tmp_path, configure, plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    rows = [
        books.make_component(1, plan, op=n)
        for plan, count in plans.items()
        for n in range(count)
    ]
    data_dir = books.write_book(tmp_path, policy_components=rows)
    assert get_largest_task_share(JOBS["model_points_unrounded"](spark, data_dir)) < 0.3


@pytest.mark.parametrize("name", ["model_points_unrounded", "package_relabel"])
@pytest.mark.parametrize(
    "plans",
    [
        pytest.param({"R1LD": 100, "CM01": 100, "HI01": 1}, id="few rows"),
        pytest.param(
            {"R1LD": 50, "CM01": 50, "HI01": 1_500, "R7PD": 1, "R7SD": 1}, id="one row"
        ),
    ],
)
def test_policies_are_split_by_output_row_count(
    spark, tmp_path, configure, name, plans
):
    configure("spark.sql.shuffle.partitions", "16")
    rows = [
        books.make_component(1, plan)
        for plan, count in plans.items()
        for _ in range(count)
    ]
    result_df = JOBS[name](spark, books.write_book(tmp_path, policy_components=rows))
    num_pairs = plans["R1LD"] * plans["CM01"]
    num_split_bases = plans.get("R7PD", 0)
    num_extra_rows = (
        num_split_bases * (num_pairs**2 - 2 * num_pairs)
        if name == "model_points_unrounded"
        else 0
    )
    assert result_df.count() == len(rows) * num_pairs + num_extra_rows
    assert get_largest_task_share(result_df) < 0.2


def test_salt_replication_is_bounded_on_large_clusters():
    grids = lanes.plan_salt_grids([JoinKeyStats((1,), 10_000)], tasks=2_000)
    assert grids == {(1,): (79, 1, 1)}
    (grid,) = lanes.plan_salt_grids(
        [JoinKeyStats((1,), 10_000, 10_000)], tasks=2_000
    ).values()
    assert grid.left_lanes * grid.right_lanes >= 16_000
    assert 10_000 * (grid.left_lanes + grid.right_lanes) < 0.03 * 10_000**2


def test_number_of_salted_policies_is_not_capped(spark, configure):
    template_df = books.make_dataframe(spark, [books.make_component(0)]).drop("polno")
    components_df = template_df.selectExpr(
        "*", "explode(sequence(0, 1200 * 300 - 1)) AS n"
    )
    facts = PolicyFacts(components_df.withColumn("polno", F.expr("n div 300")))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    configure("spark.sql.shuffle.partitions", "2000")
    grids = lanes.plan_salt_grids(facts.part_loads, tasks=2_000)
    assert grids == {(polno, False): (3, 1, 1) for polno in range(1_200)}


@pytest.fixture(scope="module")
def master_policy_book(tmp_path_factory):
    """Write a dataset of policies skewed by many component pairs, protection or savings rows."""

    def make_components(polno, plan, count):
        return [
            books.make_component(polno, plan, op=n * 900, cur_sa=n * 5_000)
            for n in range(count)
        ]

    skewed_rows = [
        *(
            make_components(901, "R1LD", 3)
            + make_components(901, "CM01", 2)
            + make_components(901, "HI01", 2_000)
        ),
        *(make_components(902, "R7PD", 2_000) + make_components(902, "R7SD", 2)),
        *(make_components(903, "R7PD", 2) + make_components(903, "R7SD", 2_000)),
        *make_components(904, "R7SD", 2_000),
        *(
            make_components(905, "R1LD", 7)
            + make_components(905, "CM01", 5)
            + make_components(905, "HI01", 1)
        ),
        *(make_components(905, "R7PD", 2) + make_components(905, "R7SD", 3)),
    ]
    tables = books.generate_edge_case_tables(seed=2)
    tables["policy_components"] += skewed_rows
    tables["policy_amendments"] += [
        books.make_amendment(10_000 + n, 500, row)
        for n, row in enumerate(make_components(904, "R1LD", 2_000))
    ]
    return books.write_book(tmp_path_factory.mktemp("masters"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "model_points_inforce",
        "protection_savings_merge",
        "package_relabel",
        "rider_sa_basic",
        "fanout_audit",
        "policy_consistency_audit",
        "amendment_upsert",
    ],
)
def test_jobs_match_reference_sql_on_skewed_data(spark, master_policy_book, name):
    job = JOBS[name]
    assert_meets_specification(job(spark, master_policy_book), job, master_policy_book)


def get_executed_stages(spark):
    """Return the IDs of stages with completed tasks in the last 20 jobs, ignoring skipped ones."""
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup())[-20:])
    stages = (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    return {stage.stageId for stage in stages if stage and stage.numCompletedTasks}


def test_model_points_are_unchanged_after_shuffle_output_loss(
    spark, master_policy_book
):
    points_df = JOBS["model_points_unrounded"](spark, master_policy_book)
    expected = Counter(points_df.collect())

    # Partitions are fetched one at a time, so later ones read recomputed shuffle output.
    row_iterator = points_df.toLocalIterator()
    actual = Counter([next(row_iterator)])
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    stages_before = get_executed_stages(spark)
    actual.update(row_iterator)

    assert (
        len(get_executed_stages(spark) - stages_before)
        > points_df.rdd.getNumPartitions()
    )
    assert actual == expected
