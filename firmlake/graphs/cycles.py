"""Strongly connected components (SCCs) in three steps (based on Slota, Rajamanickam and Madduri, IPDPS 2014).

Trimming drops most edges, since few lie on a cycle. The rest form many small weakly connected components, which
tasks search in parallel. Components too large for one task are split by colouring, and the resulting subgraphs
go through the same steps again.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.graphs.components import connected_components
from firmlake.graphs.reachability import LabelRetention, propagate_labels
from firmlake.operators.skew import (
    balanced_join,
    get_hot_key_threshold,
    join_pair_attributes,
    with_group_aggregates,
)
from firmlake.scratch import MaterializedFrame, save

_FORWARD, _BACKWARD = ">", "<"


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that lies on a cycle with its strongly connected ``component``.

    Edges (``a`` to ``b``) must be distinct, with no self-loops. Node IDs and the arbitrary labels are strings.
    """
    max_task_edges = get_hot_key_threshold(edges.sparkSession)
    is_large = F.col("part_edges") > max_task_edges
    results: list[DataFrame] = []
    while True:
        graph = save(
            _with_weak_components(_trim_sources_and_sinks(save(edges))),
            n_in_large=F.count_if(is_large),
        )
        n_batches = max(1, math.ceil(graph.n_rows / max_task_edges))
        small = graph.frame.where(~is_large).select(
            "a", "b", F.pmod(F.hash("part"), F.lit(n_batches)).alias("batch")
        )
        results.append(
            small.groupBy("batch").applyInArrow(
                _run_kosaraju, "node string, component string"
            )
        )
        if not graph.metrics["n_in_large"]:
            return reduce(DataFrame.unionByName, results)
        members, edges = _split_by_colour(
            save(graph.frame.where(is_large).select("a", "b")), seed=len(results)
        )
        results.append(members)


def _trim_sources_and_sinks(graph: MaterializedFrame) -> MaterializedFrame:
    """Drop edges at nodes that lack a way in or a way out, again and again while that halves the graph."""
    while graph.n_rows:
        ends = graph.frame.select(F.posexplode(F.array("a", "b")).alias("end", "node"))
        internal = (
            ends.groupBy("node")
            .agg((F.min("end") < F.max("end")).alias("both"))
            .where("both")
            .select("node")
        )
        trimmed = save(join_pair_attributes(graph, internal, "node").select("a", "b"))
        graph.discard()
        if 2 * trimmed.n_rows > graph.n_rows:
            return trimmed
        graph = trimmed
    return graph


def _with_weak_components(graph: MaterializedFrame) -> DataFrame:
    """Add each edge's weakly connected component (``part``) and that component's edge count (``part_edges``)."""
    components = connected_components(graph.frame).withColumnsRenamed(
        {"node": "a", "component": "part"}
    )
    return with_group_aggregates(
        save(balanced_join(graph, components, "a")), ["part"], part_edges=F.count("*")
    )


def _run_kosaraju(edges: pa.Table) -> pa.Table:
    """Find the multi-node SCCs in a batch of whole weakly connected components using Kosaraju's algorithm."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist(), strict=True):
        successors[a].append(b)
        predecessors[b].append(a)
    visited, assigned = set(), set()
    postorder = [
        node
        for start in successors
        for node in _dfs_postorder(successors, start, visited)
    ]
    components = (
        list(_dfs_postorder(predecessors, start, assigned))
        for start in reversed(postorder)
    )
    labels = {}
    for members in components:
        if len(members) > 1:
            labels |= dict.fromkeys(members, min(members))
    return pa.table(
        {
            "node": pa.array(labels.keys(), pa.string()),
            "component": pa.array(labels.values(), pa.string()),
        }
    )


def _dfs_postorder(
    neighbours: Mapping[str, list[str]], start: str, visited: set[str]
) -> Iterator[str]:
    """Yield the unvisited nodes reachable from ``start`` in depth-first postorder, adding them to ``visited``."""
    stack = [(start, False)]
    while stack:
        node, is_explored = stack.pop()
        if is_explored:
            yield node
        elif node not in visited:
            visited.add(node)
            stack.append((node, True))
            stack.extend((neighbour, False) for neighbour in neighbours.get(node, ()))


def _split_by_colour(
    graph: MaterializedFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members of the SCCs resolved by colouring, and the edges that contain all remaining cycles.

    Nodes are ranked randomly, then coloured with the minimum rank among their ancestors and among their
    descendants. If both ranks come from the same node, the coloured node is in that node's SCC. All members of
    an SCC share a colour, so edges between differently coloured nodes cannot lie on a cycle.
    """
    coloured = join_pair_attributes(
        graph, save(_colour_nodes(graph.frame, seed)).frame, "node"
    )
    same_colour = save(
        coloured.where(F.col("colour_a") == F.col("colour_b")).select(
            "a", "b", "colour_a.*"
        )
    ).frame
    graph.discard()
    is_resolved = F.col("above") == F.col("below")
    members = same_colour.where(is_resolved).select(
        F.col("a").alias("node"), F.col("above").alias("component")
    )
    return members.distinct(), same_colour.where(~is_resolved).select("a", "b")


def _colour_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Compute each node's ``colour``: the minimum rank of its ancestors (``above``) and descendants (``below``).

    Both include the node itself and come from one label propagation over the graph and a reversed copy.
    """
    forward = edges.select(
        _prefix_node_id(_FORWARD, "a").alias("a"),
        _prefix_node_id(_FORWARD, "b").alias("b"),
    )
    backward = edges.select(
        _prefix_node_id(_BACKWARD, "b").alias("a"),
        _prefix_node_id(_BACKWARD, "a").alias("b"),
    )
    all_edges = forward.unionByName(backward)
    original_id = F.substr(F.col("node"), F.lit(2))
    rank = F.concat(
        F.lpad(F.hex(F.xxhash64(original_id, F.lit(seed))), 16, "0"), original_id
    )
    seeds = (
        all_edges.select(F.explode(F.array("a", "b")).alias("node"))
        .distinct()
        .withColumn("label", rank)
    )
    above, below = (
        F.max(F.when(F.col("node").startswith(tag), F.col("label")))
        for tag in (_FORWARD, _BACKWARD)
    )
    colour = F.struct(above.alias("above"), below.alias("below")).alias("colour")
    return (
        propagate_labels(all_edges, seeds, LabelRetention.SMALLEST)
        .groupBy(original_id.alias("node"))
        .agg(colour)
    )


def _prefix_node_id(prefix: str, column: str) -> Column:
    return F.concat(F.lit(prefix), column)
