"""Compute connected components by iterative graph contraction.

Edges are split into partitions of bounded size, and each task finds its partition's components.
Every node is then replaced by its leader, the best-ranked node it was found to be connected to.
This leaves a smaller graph of the edges that still cross components. Ranks are pseudo-random and
change on each iteration, so even a long chain shrinks by a constant factor each time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.lookup import lookup
from starload.sources.scratch import materialize

EDGES_PER_TASK_SETTING = "spark.starload.edgesPerTask"
DEFAULT_EDGES_PER_TASK = 1_000_000

_MIN_EDGES_PER_TASK = 10_000


def with_component(nodes: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying each node's connected component.

    ``id_col`` names a BIGINT node id column, and the two columns of ``edges`` hold those ids.
    """
    edges = _distinct_edges(edges.toDF("a", "b"))
    mappings: list[DataFrame] = []
    while num_tasks := _choose_task_count(edges):
        leaders = materialize(_find_leaders(edges, num_tasks, seed=len(mappings)))
        mappings.append(leaders)
        if num_tasks == 1:
            break
        a_replaced = _replace_with_leaders(edges, "a", leaders)
        edges = _distinct_edges(
            _replace_with_leaders(a_replaced, "b", leaders, drawn_from=edges)
        )

    if not mappings:
        return nodes.withColumn("component", F.col(id_col))
    leaders = mappings.pop()
    for mapping in reversed(mappings):
        leaders = materialize(_replace_with_leaders(mapping, "leader", leaders))
    labelled = nodes.join(leaders.toDF(id_col, "component"), id_col, "left")
    return labelled.withColumn("component", F.coalesce("component", id_col))


def _choose_task_count(edges: DataFrame) -> int:
    """Choose enough tasks to cap partition size, or more if cores and edge count justify it."""
    spark = edges.sparkSession
    num_edges = edges.count()
    max_per_task = int(
        spark.conf.get(EDGES_PER_TASK_SETTING, str(DEFAULT_EDGES_PER_TASK))
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_edges // _MIN_EDGES_PER_TASK
    )
    return max(math.ceil(num_edges / max_per_task), parallelism)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered.distinct())


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Replace each id in ``column`` with its leader, if it has one."""
    joined = lookup(
        df, leaders.toDF(column, "_leader"), [column], drawn_from=drawn_from
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _find_leaders(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Return a ``node`` to ``leader`` mapping for every edge endpoint."""

    def rank(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    return (
        edges.repartitionByRange(num_tasks, "a", "b")
        .select("a", "b", rank("a").alias("rank_a"), rank("b").alias("rank_b"))
        .mapInArrow(_find_partition_components, "node BIGINT, leader BIGINT")
        .groupBy("node")
        .agg(F.min_by("leader", rank("leader")).alias("leader"))
    )


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    a, b, rank_a, rank_b = (
        column.to_numpy() for column in pa.Table.from_batches(batches)
    )
    ids, first_index, edges = np.unique(
        np.r_[a, b], return_index=True, return_inverse=True
    )
    by_rank = np.argsort(np.r_[rank_a, rank_b][first_index], kind="stable")
    ids = ids[by_rank]
    edges = np.argsort(by_rank)[edges].reshape(2, -1)
    yield pa.record_batch(
        {"node": ids, "leader": ids[label_components(len(ids), edges)]}
    )


def label_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its component.

    Runs in memory. ``edges`` has shape ``(2, num_edges)``.
    """
    root = np.arange(num_nodes)
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root
