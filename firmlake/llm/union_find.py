"""Union-find over a parent-pointer table, using only built-in Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.staging import materialize
from firmlake.operators.skew import balanced_join
from firmlake.scratch import MaterializedFrame


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the undirected edges (``a``, ``b``) to its ``root``, the component's minimum node.

    Each union step attaches every root that has a smaller neighbour to its smallest one. Paths are then compressed by
    pointer jumping, and the edges are contracted onto the remaining roots. Any two steps at least halve the number of
    roots with edges. Every step is materialized, so losing an executor only recomputes part of one step.
    """
    parent_tables: list[MaterializedFrame] = []
    active_edges = _canonicalise_links(edges)
    while active_edges.n_rows:
        parents = active_edges.frame.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("root")
        )
        parent_tables.append(_compress_paths(materialize(parents)))
        contracted_edges = _canonicalise_links(
            _replace_with_parents(
                _replace_with_parents(active_edges.frame, "a", parent_tables[-1]),
                "b",
                parent_tables[-1],
            )
        )
        active_edges.discard()
        active_edges = contracted_edges
    if not parent_tables:
        return active_edges.frame.toDF("node", "root")

    roots = parent_tables.pop()
    for parent_table in reversed(parent_tables):
        roots = materialize(
            _replace_with_parents(parent_table.frame, "root", roots).unionByName(
                roots.frame
            )
        )
    return roots.frame.select("node", "root")


def _canonicalise_links(edges: DataFrame) -> MaterializedFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.where(F.col("a") < F.col("b")).distinct())


def _compress_paths(parents: MaterializedFrame) -> MaterializedFrame:
    """Repeatedly replace each node's parent with its grandparent until every node points to a root."""
    while True:
        grandparents = _replace_with_parents(
            parents.frame.withColumn("before", F.col("root")), "root", parents
        )
        compressed = materialize(
            grandparents, n_moved=F.count_if(F.col("root") != F.col("before"))
        )
        parents.discard()
        parents = compressed
        if not compressed.metrics["n_moved"]:
            return parents


def _replace_with_parents(
    df: DataFrame, column: str, parents: MaterializedFrame
) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    lookup = parents.select(F.col("node").alias(column), F.col("root").alias("parent"))
    return (
        balanced_join(df, lookup, column, "left")
        .withColumn(column, F.coalesce("parent", column))
        .drop("parent")
    )
