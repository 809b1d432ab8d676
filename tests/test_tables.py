"""Test read consistency of stored tables after successful and interrupted writes."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pointmill import workspace
from pointmill.schemas import LONG, TEXT, columns
from pointmill.sources.folders import Folder
from pointmill.sources.results import publish_results, write_result
from pointmill.sources.tables import (
    AppendOnlyTable,
    MonthlyTable,
    PolicyTable,
    SnapshotTable,
)
from tests.books import make_dataframe
from tests.compare import sorted_rows
from tests.stops import SimulatedCrash

SCHEMA = columns(polno=LONG, plan=TEXT)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


@pytest.fixture
def rows(spark):
    return lambda *records: make_dataframe(
        spark, [dict(zip(SCHEMA.names, record)) for record in records], SCHEMA
    )


@pytest.fixture
def failing(spark):
    """Return a DataFrame that raises an error when its last row is evaluated."""
    plan_expr = "IF(id < 99, 'x', raise_error('stop')) AS plan"
    return spark.range(100).selectExpr("id AS polno", plan_expr)


def test_results_are_never_overwritten(folder, rows):
    write_result(rows((1, "a")), folder, "result")
    with pytest.raises(FileExistsError):
        write_result(rows((2, "b")), folder, "result")
    assert sorted_rows(folder.spark.read.parquet((folder / "result").path)) == [
        (1, "a")
    ]


def test_failed_write_cleans_up_and_allows_retry(folder, rows, failing):
    with pytest.raises(PySparkException, match="stop"):
        write_result(failing.coalesce(1), folder, "result")
    assert folder.names() == []
    assert sorted_rows(write_result(rows((1, "a")), folder, "result")) == [(1, "a")]


@pytest.mark.parametrize("stops_at", ["a", "b", "c"])
def test_rerun_completes_interrupted_publish(folder, stops_at):
    names = ["a", "b", "c"]
    original_move_to = Folder.move_to

    def move_or_crash(source, target):
        if target.path.endswith(f"/{stops_at}"):
            raise SimulatedCrash
        original_move_to(source, target)

    with mock.patch.object(Folder, "move_to", move_or_crash), pytest.raises(
        SimulatedCrash
    ):
        publish_results(
            folder,
            names,
            lambda staging: [(staging / name).mark("first") for name in names],
        )
    publish_results(
        folder, names, lambda staging: pytest.fail("the set was written already")
    )
    assert [(folder / name).names() for name in names] == [["first"]] * 3
    with pytest.raises(FileExistsError):
        publish_results(
            folder, names, lambda staging: pytest.fail("the set is complete")
        )


def test_failed_replace_preserves_previous_snapshot(folder, rows, failing):
    table = SnapshotTable(folder, SCHEMA)
    assert not table.exists() and table.read().isEmpty()
    table.replace(rows((1, "a")))
    with pytest.raises(PySparkException, match="stop"):
        table.replace(failing)
    # Simulate a version that has all its data files but no commit marker.
    rows((8, "unmarked")).write.parquet((folder / "commit=9").path)
    assert sorted_rows(table.read()) == [(1, "a")]
    table.replace(table.read().union(rows((2, "b"))))
    assert table.commits() == [1, 10]
    assert {"commit=1", "commit=9"} <= {Path(path).name for path in table.superseded()}
    assert sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_append_only_table_skips_existing_keys(folder, rows):
    table = AppendOnlyTable(folder, SCHEMA, key=["polno"])
    table.add_new(rows((1, "a")))
    table.add_new(rows((1, "again"), (2, "b")))
    assert sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    assert table.superseded() == []


def test_month_partitions_are_overwritten_independently(folder, rows):
    table = MonthlyTable(folder, SCHEMA)
    three_months_df = rows((1, "a"), (2, "b"), (3, "c")).withColumn(
        "val_month", F.expr("int(polno)")
    )
    table.put_months(three_months_df)
    table.put_month(2, rows((7, "new")))
    assert sorted_rows(table.read()) == [(1, "a", 1), (3, "c", 3), (7, "new", 2)]
    table.put_month(3, rows())
    table.put_months(three_months_df.filter("false"), also=[2])
    assert table.months() == [1, 2, 3]
    assert sorted_rows(table.read()) == [(1, "a", 1)]


@pytest.mark.parametrize(
    "change", [["polno"], ["*", "1 AS extra"], ["int(polno) AS polno", "plan"]]
)
def test_monthly_table_rejects_schema_mismatch(folder, rows, change):
    table = MonthlyTable(folder, SCHEMA)
    with pytest.raises(ValueError, match="columns differ"):
        table.put_month(1, rows((1, "a")).selectExpr(*change))
    assert not table.exists()


@pytest.mark.parametrize("max_patches", [2, 50], ids=["folded", "not folded"])
def test_patches_upsert_and_delete_whole_policies(folder, rows, max_patches):
    table = PolicyTable(folder, SCHEMA, max_patches)
    base_rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d")]
    table.base.replace(rows(*base_rows))
    assert sorted_rows(table.read()) == base_rows
    patch_df = table.patch(
        rows((2,), (2,), (3,), (4,), (5,)), rows((2, "e"), (4, None))
    )
    assert sorted_rows(patch_df) == [(2, "e"), (4, None)]
    assert sorted_rows(table.read()) == [(1, "a"), (1, "a"), (2, "e"), (4, None)]
    table.patch(rows((3,), (4,)), rows((3, "back")))
    table.patch(rows((2,)), rows((2, "f"), (2, "f")))
    assert sorted_rows(table.read()) == [
        (1, "a"),
        (1, "a"),
        (2, "f"),
        (2, "f"),
        (3, "back"),
    ]
    assert sorted_rows(table.base.read()) == base_rows
    superseded = [Path(path).name for path in table.superseded()]
    assert superseded == (["commit=1", "commit=2"] if max_patches == 2 else [])


def test_compaction_does_not_rewrite_previously_compacted_commits(folder, rows):
    table = PolicyTable(folder, SCHEMA, max_patches=3)
    for polno in range(7):
        table.patch(rows((polno,), (polno - 4,)), rows((polno, "a")))
    assert sorted_rows(table.read()) == [(polno, "a") for polno in range(3, 7)]
    second_compaction_df = folder.spark.read.parquet((table.folder / "commit=8").path)
    assert sorted_rows(
        second_compaction_df.filter("NOT is_header").select("polno")
    ) == [(3,), (4,), (5,)]
    assert (table.folder / "commit=4").path not in table.superseded()


def make_stub_session(master, **conf):
    """Return a minimal SparkSession stub for resolving the shared folder."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_requires_shared_folder_setting():
    configured_session = make_stub_session(
        "yarn", **{workspace.SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert workspace.new_shared_path(configured_session).startswith(
        "hdfs:///shared/pointmill-"
    )
    with pytest.raises(ValueError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(make_stub_session("yarn"))


def test_local_session_reuses_default_shared_folder():
    local_session = make_stub_session("local[2]")
    assert (
        workspace.get_shared_folder(local_session)
        == workspace.get_shared_folder(local_session)
        is not None
    )
