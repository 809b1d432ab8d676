"""Connected components of a graph whose nodes are integers."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmill.llm.scratch import Store

LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, store: Store, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each `node` of a two-column edge list to its `component`, the smallest reachable node.

    The smallest node of a component has no row. In each iteration, every task contracts a bounded
    partition of the edges into stars. Multiple parents of a node are then hooked together, and
    pointer jumping links each node to its grandparent. Edges are partitioned evenly, so
    high-degree nodes do not cause skew.
    """
    edges = store(edges.toDF("node", "parent"))
    while True:
        num_partitions = max(1, math.ceil(edges.count() / links_per_task))
        partitioned_edges = edges.select("node", "parent").repartition(num_partitions)
        stars = store(
            partitioned_edges.mapInArrow(_contract_components, "node long, parent long")
        )
        if num_partitions == 1:
            return stars.toDF("node", "component")
        edges = store(_hook_and_jump(stars, store))
        if edges.filter("moved").isEmpty():
            return edges.select("node", F.col("parent").alias("component"))


def _hook_and_jump(stars: DataFrame, store: Store) -> DataFrame:
    # The collected sets are bounded: a node has at most one parent per task.
    parents = store(stars.groupBy("node").agg(F.collect_set("parent").alias("parents")))
    min_parent = F.array_min("parents")
    grandparents = parents.select(
        F.col("node").alias("best"), min_parent.alias("grandparent")
    )
    return (
        parents.withColumn("best", min_parent)
        .join(grandparents, "best", "left")
        .select(
            F.explode(F.array_append("parents", F.col("node"))).alias("node"),
            F.coalesce("grandparent", "best").alias("parent"),
            ((F.size("parents") > 1) | F.col("grandparent").isNotNull()).alias("moved"),
        )
        .filter(F.col("node") != F.col("parent"))
    )


def _contract_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["node"], batch["parent"]]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        roots = nodes[merge_roots(np.arange(len(nodes)), *node_indices.reshape(2, -1))]
        is_child = roots != nodes
        yield pa.record_batch({"node": nodes[is_child], "parent": roots[is_child]})


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of `left[i]` and `right[i]`; `roots` maps each node to its set's minimum."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
