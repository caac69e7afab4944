"""PageRank-style score propagation over weighted edges."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.skew import balanced_join, find_hot_keys
from firmlake.scratch import MaterializedFrame, save

# Square the edge table only if the number of two-edge paths is at most this multiple of the original edge count.
MAX_GROWTH = 4

_STEPS_PER_PASS = 4
# Each round of node elimination doubles the length of the chains that are bypassed.
_BYPASS_ROUNDS = 8


def solve_scores(
    edges: DataFrame, base: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Solve ``score(a) = base(a) + sum of weight * score(b)`` over the edges (``a``, ``b``, ``weight``).

    ``base`` must contain every ``node`` with a positive ``score``, and the weights of the edges into any ``b`` must
    sum to less than 1. Every returned score is within the relative ``tolerance`` of the exact solution.

    The solution sums the contributions of paths of all lengths. Each pass doubles the path length covered by
    squaring the edge table, so a few passes replace over a hundred iterations, and nodes on no path of that length
    become inactive. The size of the squared table is computed up front. If hubs would make it too large, their
    low-degree neighbours are first eliminated from the equations. If it is still too large, the pass runs a few
    propagation steps instead of squaring.
    """
    is_converged = F.col("n_starting") + F.col("n_ending") == 0
    metrics = {
        "change": F.max(F.try_divide("gain", "floor")),
        "n_settled": F.count_if(is_converged),
        "n_drained": F.count_if((F.col("gain") == 0) & (F.col("n_ending") > 0)),
        "n_two_edge_paths": F.sum(
            F.col("n_starting").cast("double") * F.col("n_ending")
        ),
    }
    paths = save(edges)
    budget = MAX_GROWTH * paths.n_rows
    paths, base = _eliminate_low_degree_nodes(paths, base, budget)
    # "flow" is the residual: the part of a score not yet propagated. "floor" is the residual at the last squaring.
    active = base.withColumns({"flow": F.col("score"), "floor": F.col("score")})
    converged_dfs = []
    previous_scores = None
    use_squaring = True
    while True:
        hot = find_hot_keys(paths, ["b"])
        scores = save(_pass_flow_on(active, paths.frame, hot), **metrics)
        if previous_scores and not previous_scores.metrics["n_settled"]:
            previous_scores.discard()

        # If gain is at most e * floor, the relative error is at most e, or e squared right after a squaring.
        change = scores.metrics["change"] or 0
        if change <= (math.sqrt(tolerance) if use_squaring else tolerance):
            paths.discard()
            return reduce(DataFrame.unionByName, converged_dfs, scores.frame).select(
                "node", "score"
            )

        if scores.metrics["n_settled"]:
            converged_dfs.append(scores.frame.where(is_converged))
        active = scores.frame.where(~is_converged)
        previous_scores = scores
        use_squaring = scores.metrics["n_two_edge_paths"] <= budget
        if use_squaring:
            active = active.withColumns(
                dict.fromkeys(("flow", "floor"), F.col("flow") + F.col("gain"))
            )
            paths = _square_path_matrix(paths, hot)
        else:
            active = active.withColumn("flow", F.col("gain"))
            if scores.metrics["n_drained"]:
                paths = _filter_active_paths(paths, active, hot)
            active = _propagate_scores(active, paths.frame, hot)


def _eliminate_low_degree_nodes(
    paths: MaterializedFrame, base: DataFrame, budget: int
) -> tuple[MaterializedFrame, DataFrame]:
    """Return an equivalent system in which hubs bypass their low-degree neighbours, so that it can be squared.

    The equation of each low-degree node is substituted wherever its score is used. Cycles that leave a hub and
    return through such nodes then collapse into one self-loop, and edges to leaves are removed.
    """
    out_degree = F.col("n_starting").cast("double")
    in_degree = F.col("n_ending")
    is_low_degree = (out_degree <= MAX_GROWTH) & (in_degree > 0)
    size_metrics = {
        "n_small": F.count_if(is_low_degree),
        "if_squared": F.sum(out_degree * in_degree),
        "if_bypassed": F.sum(
            F.when(is_low_degree, out_degree).otherwise(1) * in_degree
        ),
    }
    for _ in range(_BYPASS_ROUNDS):
        endpoints = paths.frame.select(
            F.posexplode(F.array("a", "b")).alias("end", "node")
        ).groupBy("node")
        degrees = save(
            endpoints.agg(
                F.sum(1 - F.col("end")).alias("n_starting"),
                F.sum("end").alias("n_ending"),
            ),
            **size_metrics
        )
        sizes = degrees.metrics
        if (
            not sizes["n_small"]
            or not sizes["if_bypassed"] <= budget < sizes["if_squared"]
        ):
            break
        paths, base = _substitute_nodes(paths, base, degrees.frame.where(is_low_degree))
    return paths, base


def _substitute_nodes(
    paths: MaterializedFrame, base: DataFrame, nodes: DataFrame
) -> tuple[MaterializedFrame, DataFrame]:
    """Replace each edge into ``nodes`` with its target's weighted base score and outgoing edges."""
    hot = find_hot_keys(paths, ["b"])
    target_base = base.join(nodes, "node", "semi").select(
        F.col("node").alias("b"), "score"
    )
    joined = save(balanced_join(paths, target_base, "b", "left", hot=hot))
    bypassed = joined.frame.dropna(subset="score")
    unmatched = joined.frame.where(F.isnull("score"))
    contributions = bypassed.select(
        F.col("a").alias("node"), (F.col("weight") * F.col("score")).alias("score")
    )
    updated_base = save(
        base.unionByName(contributions)
        .groupBy("node")
        .agg(F.sum("score").alias("score"))
    )
    updated_paths = _merged(
        _extend_paths(bypassed, paths.frame, hot).unionByName(
            unmatched.select("a", "b", "weight")
        )
    )
    joined.discard()
    paths.discard()
    return updated_paths, updated_base.frame


def _propagate_scores(scores: DataFrame, paths: DataFrame, hot: list[int]) -> DataFrame:
    """Run all but the last propagation step of a pass, without materializing intermediate results."""
    steps = [scores.select("node", "flow")]
    for _ in range(_STEPS_PER_PASS - 1):
        grouped = balanced_join(
            paths, steps[-1].toDF("b", "flow"), "b", hot=hot
        ).groupBy(F.col("a").alias("node"))
        steps.append(grouped.agg(F.sum(F.col("weight") * F.col("flow")).alias("flow")))
    dfs = [
        scores.select("node", "score", "floor"),
        *(step.toDF("node", "score") for step in steps[1:]),
        steps[-1],
    ]
    totals = (
        F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
        for name in ("score", "flow", "floor")
    )
    return _union_all(dfs).groupBy("node").agg(*totals)


def _pass_flow_on(scores: DataFrame, paths: DataFrame, hot: list[int]) -> DataFrame:
    """Propagate residuals one step, add the resulting ``gain`` to each score, and compute out- and in-degrees."""
    joined = balanced_join(
        paths, scores.select(F.col("node").alias("b"), "flow"), "b", hot=hot
    )
    dfs = [
        scores.select("node", "score", "flow", "floor"),
        joined.select(
            F.col("a").alias("node"),
            (F.col("weight") * F.col("flow")).alias("arriving"),
        ),
        paths.select(F.col("b").alias("node"), F.lit(True).alias("is_end")),
    ]
    gain = F.coalesce(F.sum("arriving"), F.lit(0.0))
    return (
        _union_all(dfs)
        .groupBy("node")
        .agg(
            (F.sum("score") + gain).alias("score"),
            gain.alias("gain"),
            F.sum("flow").alias("flow"),
            F.sum("floor").alias("floor"),
            F.count("arriving").alias("n_starting"),
            F.count("is_end").alias("n_ending"),
        )
    )


def _filter_active_paths(
    paths: MaterializedFrame, scores: DataFrame, hot: list[int]
) -> MaterializedFrame:
    """Drop paths into nodes with zero residual. Such nodes have no long enough path left, so it stays zero."""
    active_nodes = scores.where(F.col("flow") > 0).select(F.col("node").alias("b"))
    active_paths = save(balanced_join(paths, active_nodes, "b", "semi", hot=hot))
    paths.discard()
    return active_paths


def _square_path_matrix(paths: MaterializedFrame, hot: list[int]) -> MaterializedFrame:
    squared = _merged(_extend_paths(paths.frame, paths.frame, hot))
    paths.discard()
    return squared


def _extend_paths(edges: DataFrame, paths: DataFrame, hot: list[int]) -> DataFrame:
    """Join each edge to every path that starts at its target, multiplying their weights."""
    next_hops = paths.select("a", "b", "weight").toDF("b", "end", "onward_weight")
    joined = balanced_join(edges, next_hops, "b", hot=hot)
    return joined.select(
        "a",
        F.col("end").alias("b"),
        (F.col("weight") * F.col("onward_weight")).alias("weight"),
    )


def _merged(paths: DataFrame) -> MaterializedFrame:
    return save(paths.groupBy("a", "b").agg(F.sum("weight").alias("weight")))


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
