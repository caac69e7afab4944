"""Community detection by modularity-based affinity clustering (Bateni et al., NeurIPS 2017).

Every node starts in its own community. In each iteration, every community selects the neighbour with the highest
modularity gain (edge weight above that expected from their weighted degrees), and all merges are applied at
once. The contracted graph is much smaller than the previous one, so few iterations are needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.graphs.components import connected_components
from firmlake.operators.skew import balanced_join, find_hot_keys, join_pair_attributes
from firmlake.scratch import MaterializedFrame, save


def detect_communities(
    edges: DataFrame, min_affinity: float = 0.05, min_gain: float = 0.005
) -> DataFrame:
    """Assign each ``node`` an arbitrary ``community`` label, given distinct undirected edges (``a``, ``b``, ``weight``).

    Communities are connected. A community can select an edge only if its excess weight is at least ``min_affinity``
    times the community's weighted degree; modularity alone would let communities grow with the graph until they
    are no longer cohesive. Iteration stops once the selected edges' excess weight, as a fraction of the total
    volume, falls below ``min_gain``. Weights must be large integers so the result is independent of partitioning.
    """
    graph = save(
        edges.withColumn("rank", F.xxhash64("a", "b")), total_volume=2 * F.sum("weight")
    )
    total_volume = graph.metrics["total_volume"] or 1
    members = save(
        _compute_weighted_degrees(graph).select(
            "node", F.col("node").alias("community")
        )
    )
    while True:
        selected = save(
            _find_strongest_edges(graph, total_volume, min_affinity),
            gain=F.sum("excess") / total_volume,
        )
        merges = save(connected_components(selected.frame))
        relabelled = _relabel(members, ["community"], merges)
        if (selected.metrics["gain"] or 0) < min_gain:
            return relabelled
        stale_frames = (graph, members, selected, merges)
        graph = save(_contract(graph, merges))
        members = save(relabelled)
        for frame in stale_frames:
            frame.discard()


def _compute_weighted_degrees(graph: MaterializedFrame) -> DataFrame:
    """Sum the edge weights at each node. Self-loops represent intra-community edges and count twice."""
    endpoints = graph.frame.select(F.explode(F.array("a", "b")).alias("node"), "weight")
    return endpoints.groupBy("node").agg(F.sum("weight").alias("volume"))


def _find_strongest_edges(
    graph: MaterializedFrame, total_volume: int, min_affinity: float
) -> DataFrame:
    """For each node ``b``, return the neighbour ``a`` with the highest excess weight, if it meets ``min_affinity``."""
    edges = join_pair_attributes(graph, _compute_weighted_degrees(graph), "node").where(
        F.col("a") != F.col("b")
    )
    excess = F.col("weight") - F.col("volume_a") / total_volume * F.col("volume_b")
    directions = [
        F.struct(
            F.col(neighbour).alias("a"),
            F.col(node).alias("b"),
            F.col(f"volume_{node}").alias("volume"),
        )
        for node, neighbour in ("ab", "ba")
    ]
    candidates = edges.select(
        F.round(excess).alias("excess"), "rank", F.inline(F.array(*directions))
    )
    eligible = candidates.where(F.col("excess") >= min_affinity * F.col("volume"))
    return (
        eligible.groupBy("b")
        .agg(F.max(F.struct("excess", "rank", "a")).alias("best"))
        .select("b", "best.*")
    )


def _contract(graph: MaterializedFrame, merges: MaterializedFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    grouped_edges = _relabel(graph, ["a", "b"], merges).groupBy(*endpoints)
    return grouped_edges.agg(
        F.sum("weight").alias("weight"), F.max("rank").alias("rank")
    )


def _relabel(
    source: MaterializedFrame, columns: Sequence[str], merges: MaterializedFrame
) -> DataFrame:
    """Replace node IDs in the given columns with their merged component IDs, leaving unmerged nodes unchanged."""
    relabelled = source.frame
    for column in columns:
        lookup = merges.frame.withColumnRenamed("node", column)
        relabelled = balanced_join(
            relabelled, lookup, column, "left", hot=find_hot_keys(source, [column])
        )
        relabelled = relabelled.withColumn(
            column, F.coalesce("component", column)
        ).drop("component")
    return relabelled
