"""Naive Bayes for any number of tokens and classes, fitted from a table of counts and scored with joins.

Scoring produces a row per item, token and class, which is far too much to shuffle. Items are therefore repartitioned
first, then broadcast-joined to the weights of frequent tokens. Only the weights of rare tokens are shuffled, packed
into one array per token.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.skew import (
    balanced_join,
    equi_join,
    fits_broadcast,
    get_shuffle_parallelism,
)
from firmlake.scratch import MaterializedFrame, save

# Smoothing strength: at this many occurrences, a token's own counts carry as much weight as the class priors.
_PRIOR_WEIGHT = 100
_ENTRY_BYTES = 32
# Number of running (item, class) score sums that fit in one task's memory.
_SCORES_PER_TASK = 500_000


def predict_naive_bayes(train_df: DataFrame, items: MaterializedFrame) -> DataFrame:
    """Predict the most likely ``label`` of each ``item`` from its distinct ``tokens``; ties go to the smallest label.

    ``train_df`` has ``tokens``, ``label`` and ``weight`` columns. Counts are smoothed towards the class priors.
    An unseen (token, class) pair then contributes zero to the score, so only observed pairs are stored.
    """
    class_counts = save(
        train_df.groupBy("label").agg(F.sum("weight").alias("n_cases")),
        total=F.sum("n_cases"),
    )
    model = save(_fit(train_df, class_counts)).frame
    is_frequent = _is_frequent_token(model)
    frequent, rare = (
        model.where(condition).select("token", "evidence")
        for condition in (is_frequent, ~is_frequent)
    )

    # Append a null token to every item; the model stores the class priors under that token.
    item_tokens = items.frame.select(
        "item", F.array_append("tokens", F.lit(None).cast("string")).alias("tokens")
    )
    exploded = item_tokens.select("item", F.explode("tokens").alias("token"))
    exploded = equi_join(
        exploded,
        F.broadcast(frequent.select("token")),
        ["token"],
        "anti",
        null_safe=True,
    )
    rare_evidence = balanced_join(exploded, rare, "token", null_safe=True).select(
        "item", F.col("evidence").alias("fetched")
    )

    n_partitions = max(
        get_shuffle_parallelism(train_df.sparkSession),
        math.ceil(items.n_rows * class_counts.n_rows / _SCORES_PER_TASK),
    )
    partitioned = item_tokens.unionByName(
        rare_evidence, allowMissingColumns=True
    ).repartition(n_partitions, "item")
    partitioned = partitioned.select(
        "item", "fetched", F.explode_outer("tokens").alias("token")
    )
    with_evidence = equi_join(
        partitioned, F.broadcast(frequent), ["token"], "left", null_safe=True
    )
    contributions = with_evidence.select(
        "item", F.inline(F.coalesce("fetched", "evidence"))
    )
    scores = contributions.groupBy("item", "label").agg(F.sum("points").alias("score"))
    return scores.groupBy("item").agg(
        F.min(F.struct(-F.col("score"), "label"))["label"].alias("label")
    )


def _fit(train_df: DataFrame, class_counts: MaterializedFrame) -> DataFrame:
    """Return each ``token`` with its count (``n_uses``) and ``evidence``: log weights (``points``) per ``label``."""
    class_prior = F.col("n_cases") / class_counts.metrics["total"]
    occurrences = train_df.select(F.explode("tokens").alias("token"), "label", "weight")
    counts = balanced_join(
        occurrences.groupBy("token", "label").agg(F.sum("weight").alias("n_uses")),
        class_counts,
        "label",
    )
    log_weights = counts.withColumn(
        "points", F.log1p(F.col("n_uses") / (_PRIOR_WEIGHT * class_prior))
    )
    log_priors = class_counts.frame.withColumns(
        {"n_uses": F.col("n_cases"), "points": F.log(class_prior)}
    )
    # Use fixed-point integers so that summation order cannot affect tie-breaking.
    entry = F.struct(
        "label", F.round(F.col("points") * 1e6).cast("long").alias("points")
    )
    by_token = log_weights.unionByName(log_priors, allowMissingColumns=True).groupBy(
        "token"
    )
    return by_token.agg(
        F.sum("n_uses").alias("n_uses"), F.collect_list(entry).alias("evidence")
    )


def _is_frequent_token(model: DataFrame) -> Column:
    """Return a predicate selecting the most frequent tokens that fit in a broadcast, in whole log2 count buckets."""
    bucket = F.floor(F.log2(F.col("n_uses") + 1))
    row_bytes = (
        F.coalesce(F.octet_length("token"), F.lit(0))
        + (F.size("evidence") + 2) * _ENTRY_BYTES
    )
    total_bytes = 0
    for bucket_id, bucket_bytes in sorted(
        model.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        total_bytes += bucket_bytes
        if not fits_broadcast(model.sparkSession, total_bytes):
            return bucket > bucket_id
    return F.lit(True)
