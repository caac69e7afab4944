"""Propagate labels along directed edges (``a`` to ``b``), sending each label over a link only once.

Each node holds labels, which identify the sources known to reach it, and links, which point to the nodes whose
labels it still has to inherit. In each iteration, a node inherits labels from each link's target: all of them if
the link is new, otherwise only the new ones. If the target has a single link itself, the link advances to that
link's target (pointer jumping), so a chain of n edges takes log n iterations; a node with several links takes one
iteration to traverse. The link count never grows, and labels of nodes with no remaining incoming or outgoing
links are moved out of the active state.
"""

from enum import Enum, auto
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.skew import balanced_join, find_hot_keys, get_hot_key_threshold
from firmlake.scratch import MaterializedFrame, save

# Each state row is a label or a link of ``node``; ``target`` holds the label value or the linked node.
_STATE = ("node", "target", "hops", "is_label")


class LabelRetention(Enum):
    """Policy for which incoming labels a node retains."""

    EVERY = auto()
    NEAREST = auto()
    SMALLEST = auto()


def propagate_labels(
    edges: DataFrame, seeds: DataFrame, keep: LabelRetention
) -> DataFrame:
    """Propagate the seeds (``node``, ``label``) over distinct edges and return ``node``, ``label`` and ``hops``.

    ``hops`` is the length of the shortest path from a node seeded with the label, 0 for that node itself.
    With ``NEAREST`` ties go to the smallest label; with ``SMALLEST`` distance is not tracked and ``hops`` is 0.
    Labels must have the same type as node IDs. Nodes that no seed reaches are omitted.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    links = edges.select("b", "a", one, F.lit(False)).toDF(*_STATE)
    labels = seeds.select("node", "label", zero, F.lit(True)).toDF(*_STATE)
    metrics = {
        "n_links": F.count_if(~F.col("is_label")),
        "n_improved": F.count_if(F.col("is_label") & F.col("is_new")),
    }
    state = save(links.unionByName(labels).withColumn("is_new", F.lit(True)), **metrics)
    n_edges = n_links_at_prune = state.metrics["n_links"]
    finished_dfs = []
    while state.metrics["n_links"] and state.metrics["n_improved"]:
        # Pruning costs an extra pass, so wait until labels dominate the state and the link count has dropped enough.
        n_links = state.metrics["n_links"]
        if (
            state.n_rows > max(2 * n_links, get_hot_key_threshold(edges.sparkSession))
            and n_links <= 0.75 * n_links_at_prune
        ):
            finished, state = _split_finished_nodes(state, metrics)
            finished_dfs = [*finished_dfs, finished.frame]
            n_links_at_prune = n_links
        next_state = save(_advance(state, keep, n_edges), **metrics)
        state.discard()
        state = next_state
    all_labels = reduce(
        DataFrame.unionByName, finished_dfs, state.frame.where("is_label")
    )
    return all_labels.select("node", F.col("target").alias("label"), "hops")


def _split_finished_nodes(
    state: MaterializedFrame, metrics: dict[str, Column]
) -> tuple[MaterializedFrame, MaterializedFrame]:
    """Split the state into the labels of nodes with no incoming or outgoing links, and the rows of active nodes."""
    links = state.frame.where(~F.col("is_label"))
    active_nodes = save(
        links.select(F.explode(F.array("node", "target")).alias("node")).distinct()
    )
    finished, remaining = (
        save(balanced_join(state, active_nodes, "node", how), **metrics)
        for how in ("anti", "semi")
    )
    state.discard()
    active_nodes.discard()
    return finished, remaining


def _advance(state: MaterializedFrame, keep: LabelRetention, n_edges: int) -> DataFrame:
    """Run one iteration: follow every link, then deduplicate each node's rows. Existing labels win ties."""
    node, target, hops, is_label = map(F.col, _STATE)
    updates = _follow_links(state)
    if keep is LabelRetention.SMALLEST:
        updates = updates.withColumn("hops", F.when(is_label, 0).otherwise(hops))
    # Drop links that point to their own node or are longer than any shortest path: they have traversed a cycle.
    updates = updates.where(is_label | ((target != node) & (hops <= n_edges)))

    existing_labels = (
        state.frame.where(is_label).select(*_STATE).withColumn("is_new", F.lit(False))
    )
    candidates = existing_labels.unionByName(updates)
    # Deduplicate by target. Unless every label is retained, a node's labels share a null key so only one is kept.
    dedup_key = target if keep is LabelRetention.EVERY else F.when(~is_label, target)
    best = F.min(F.struct(hops, target, "is_new")).alias("best")
    return (
        candidates.groupBy(node, is_label, dedup_key.alias("contest"))
        .agg(best)
        .select(node, is_label, "best.*")
    )


def _follow_links(state: MaterializedFrame) -> DataFrame:
    """Replace each link with the target's labels it has not yet propagated and, if needed, the next link."""
    state_df = state.frame.select(*_STATE, "is_new")
    labels = state_df.where("is_label")
    links = state_df.where(~F.col("is_label"))

    # Pointer jumping: a node with one link forwards it. A node with several is revisited in the next iteration.
    has_single_link = F.count("*") == 1
    next_links = links.groupBy("node").agg(
        F.when(has_single_link, F.max("target"))
        .otherwise(F.col("node"))
        .alias("target"),
        F.when(has_single_link, F.max("hops")).otherwise(0).alias("hops"),
        F.lit(False).alias("is_label"),
        F.lit(True).alias("is_new"),
    )
    # ``is_new`` is part of the join key: new rows match every link, while old rows match only new links.
    is_new_key = F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("is_new"))))
    messages = (
        labels.unionByName(next_links)
        .withColumnRenamed("node", "via")
        .withColumn("is_new", is_new_key)
    )
    receivers = links.select(
        "node",
        F.col("target").alias("via"),
        F.col("hops").alias("hops_to_via"),
        "is_new",
    )
    joined = balanced_join(
        receivers,
        messages,
        ["via", "is_new"],
        hot=find_hot_keys(state, ["target", "is_new"]),
    )
    has_jumped = F.col("hops") > 0
    updated_columns = {
        "hops": F.col("hops_to_via") + F.col("hops"),
        "is_new": F.col("is_label") | has_jumped,
    }
    return joined.withColumns(updated_columns).select(*_STATE, "is_new")
