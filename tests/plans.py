"""Helpers for inspecting Spark query plans and shuffle metrics."""

import contextlib
import io
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `df.explain` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextlib.contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plans of all queries in the block."""

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    spark.range(1).collect()
    baseline_id = get_executions().next().executionId()
    plans = []
    yield plans
    newest_first = get_executions()
    while (execution := newest_first.next()).executionId() > baseline_id:
        plans.append(execution.physicalPlanDescription())


def count_table_scans(plan: str, table: str) -> int:
    """Count the file scans in a formatted plan whose path contains `table`."""
    return len(re.findall(rf"^Location: .*{re.escape(table)}", plan, re.MULTILINE))


def measure_shuffle_bytes(spark, action) -> int:
    """Return the number of shuffle bytes written while `action` runs."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
