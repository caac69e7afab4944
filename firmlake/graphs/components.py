"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its edge partition and labels each with one of its
nodes, the root. If a node gets different roots in different partitions, those roots are connected, and these
connections become the edges of the next iteration. The edge count never increases and roots are chosen at
random, so the graph shrinks geometrically regardless of its diameter.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.skew import (
    balanced_join,
    get_hot_key_threshold,
    with_group_aggregates,
)
from firmlake.scratch import MaterializedFrame, save

MAX_TASK_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``, an arbitrary member's ID.

    Self-loops are ignored. Edges with the same ``a`` tend to share a partition, so put hub nodes in that column.
    """
    levels: list[MaterializedFrame] = []
    while not levels or levels[-1].metrics["n_undecided"]:
        graph = save(edges.select("a", "b").where(F.col("a") != F.col("b")).distinct())
        level = save(
            _contract(graph, seed=len(levels)),
            n_undecided=F.count_if(F.size("roots") > 1),
        )
        graph.discard()
        levels.append(level)
        edges = level.frame.select(
            F.col("component").alias("a"), F.explode("roots").alias("b")
        )

    labels = levels.pop().frame.select("node", "component")
    for level in reversed(levels):
        merges = labels.select(
            F.col("node").alias("component"), F.col("component").alias("merged_into")
        )
        labels = balanced_join(level, merges, "component", "left")
        labels = labels.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def assign_group_ids(
    members: DataFrame, member_col: str, label_col: str, prefix: str
) -> DataFrame:
    """Replace arbitrary labels with ``<prefix>_id``, the group's smallest member, and add ``<prefix>_size``."""
    aggregates = {f"{prefix}_id": F.min(member_col), f"{prefix}_size": F.count("*")}
    return with_group_aggregates(save(members), [label_col], **aggregates).drop(
        label_col
    )


def _contract(graph: MaterializedFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its ``roots`` (at most one per partition) and the lowest-rank one as ``component``."""

    def hash_rank(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed))

    # Range partitioning co-locates a node's edges but still splits high-degree nodes across tasks.
    partitioned = graph.frame.repartitionByRange(
        _choose_partition_count(graph), "a", "b"
    )
    ranked = partitioned.withColumns(
        {"rank_a": hash_rank("a"), "rank_b": hash_rank("b")}
    )
    local_roots = ranked.mapInArrow(
        _find_roots, graph.frame.toDF("node", "root").schema
    )
    return local_roots.groupBy("node").agg(
        F.min_by("root", hash_rank("root")).alias("component"),
        F.collect_set("root").alias("roots"),
    )


def _choose_partition_count(graph: MaterializedFrame) -> int:
    """Choose enough partitions to bound task memory, scaling up to one per core if there is enough data."""
    spark = graph.frame.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(graph.n_rows / get_hot_key_threshold(spark)),
    )
    return max(1, parallelism, math.ceil(graph.n_rows / MAX_TASK_EDGES))


def _find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in an edge partition to the lowest-rank node of its local component."""
    edge_batches = list(batches)
    if not edge_batches:
        return
    edges = pa.concat_batches(edge_batches)
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["rank_a"], edges["rank_b"]])

    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    a, b = np.split(np.argsort(rank_order)[codes], 2)
    yield pa.record_batch(
        {"node": nodes, "root": nodes.take(_label_local_components(a, b, len(nodes)))}
    )


def _label_local_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each zero-indexed node with the smallest index in its component, using hooking and pointer jumping."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return root
