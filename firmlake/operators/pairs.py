"""Candidate generation for similarity joins. Callers pick signatures (blocking keys) that only likely matches share."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.skew import (
    balanced_join,
    get_shuffle_parallelism,
    with_group_aggregates,
)
from firmlake.scratch import MaterializedFrame, save

TILE_SIZE = 256


class BlockRefinement(NamedTuple):
    """Strategy for splitting oversized blocks, where generating all pairs would cause a quadratic blowup.

    ``is_crowded`` identifies these blocks by ``n_items``, and ``sign_again`` maps their rows to more selective
    signatures. ``is_exact`` declares that the new signatures find every match among the items that receive them.
    """

    is_crowded: Column
    sign_again: Callable[[DataFrame], DataFrame]
    is_exact: bool = False


def pairs_sharing_signature(
    signed: DataFrame,
    refinement: BlockRefinement | None = None,
    tile_items: int = TILE_SIZE,
) -> DataFrame:
    """Return one row (``a`` < ``b``) per item pair and shared signature, given distinct (``signature``, ``item``) rows.

    If an ``is_probe`` column is present, probe rows are paired only with non-probe rows.

    Most signatures have a single item and are dropped before any join. Large blocks are split into tiles of
    about ``tile_items`` by ``tile_items`` items to spread pair generation across tasks.
    """
    if "is_probe" not in signed.columns:
        signed = signed.withColumn("is_probe", F.lit(False))
    is_oversized = refinement.is_crowded if refinement else F.lit(False)
    signatures = save(signed)
    counted = with_group_aggregates(
        signatures,
        ["signature"],
        n_items=F.count("*"),
        only_probes=F.bool_and("is_probe"),
    )
    blocks = save(
        counted.where((F.col("n_items") > 1) & ~F.col("only_probes")),
        n_crowded=F.count_if(is_oversized),
    )
    signatures.discard()

    regular_blocks = blocks.frame.where(~is_oversized)
    oversized_blocks = blocks.frame.where(is_oversized)
    if not blocks.metrics["n_crowded"]:
        return _pair_in_tiles(regular_blocks, tile_items)
    if refinement.is_exact:
        regular_blocks = _drop_exclusive_signatures(
            regular_blocks, save(oversized_blocks.select("item").distinct())
        )
    refined_pairs = pairs_sharing_signature(
        refinement.sign_again(oversized_blocks), tile_items=tile_items
    )
    return _pair_in_tiles(regular_blocks, tile_items).unionByName(refined_pairs)


def _drop_exclusive_signatures(
    blocks: DataFrame, items: MaterializedFrame
) -> DataFrame:
    """Drop signatures that occur only among ``items``. Both sets are usually small, which avoids a large shuffle."""
    item_counts = (
        balanced_join(blocks, items, "item", "semi")
        .groupBy("signature", "n_items")
        .count()
    )
    exclusive_signatures = save(
        item_counts.where(F.col("count") == F.col("n_items")).select("signature")
    )
    return balanced_join(blocks, exclusive_signatures, "signature", "anti")


def _pair_in_tiles(blocks: DataFrame, tile_items: int) -> DataFrame:
    # Hash each item to a bucket, then replicate it across that tile row (left side) and tile column (right side).
    n_buckets = F.ceil(F.col("n_items") / tile_items).cast("int")
    bucket = F.pmod(F.hash("item"), n_buckets)
    all_buckets = F.explode(F.sequence(F.lit(0), n_buckets - 1))
    left = blocks.select(
        "signature",
        bucket.alias("tile_row"),
        all_buckets.alias("tile_column"),
        F.col("item").alias("a"),
        "is_probe",
    )
    right = blocks.where(~F.col("is_probe")).select(
        "signature",
        all_buckets.alias("tile_row"),
        bucket.alias("tile_column"),
        F.col("item").alias("b"),
    )

    # Tiles have small inputs but large outputs, so fix the partition count to stop AQE coalescing by input size.
    join_keys = ["signature", "tile_row", "tile_column"]
    n_partitions = get_shuffle_parallelism(blocks.sparkSession)
    pairs = left.repartition(n_partitions, *join_keys).join(
        right.repartition(n_partitions, *join_keys), join_keys
    )
    a, b = F.col("a"), F.col("b")
    deduplicated = pairs.where((a < b) | (F.col("is_probe") & (a > b)))
    return deduplicated.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
