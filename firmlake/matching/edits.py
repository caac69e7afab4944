"""Exact edit-distance join, based on Pass-Join (Li, Deng, Wang and Feng, VLDB 2011).

Each small block is collected into one row and its names are compared pairwise. Larger blocks are joined on signatures.

If a name is split into four segments, two edits leave at least two intact. Each name is therefore indexed by
every pair of its segments, and probes for the pairs it could share with a name of equal length or up to two
characters shorter. Only these candidate pairs are compared.

A segment pair can be a hot key, for example a common first name. The affected names are instead indexed by every
variant with up to two characters deleted. This costs more per name, but only similar names share a variant.
"""

import json
from collections.abc import Callable
from functools import partial
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.pairs import BlockRefinement, pairs_sharing_signature
from firmlake.operators.skew import (
    balanced_join,
    join_pair_attributes,
    get_shuffle_parallelism,
    with_group_aggregates,
)
from firmlake.scratch import save

MAX_EDITS = 2

# For blocks up to this size, local pairwise comparison is cheaper than shuffling signatures.
_GATHERED_ROWS = 128
_N_SEGMENTS = MAX_EDITS + 2
# Blocks up to this size need fewer comparisons per name than they would need signatures.
_SMALL_BLOCK_SIZE = 16
_SEGMENT_PATTERNS_TYPE = (
    "array<struct<is_probe: boolean, longer_by: int, intact: array<array<int>>>>"
)


def find_fuzzy_name_pairs(
    names: DataFrame, fold: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Find pairs of distinct names at most two edits apart within each block, given (``block``, ``name``) rows.

    Returns ``block``, ``name_a`` < ``name_b`` and their ``distance``. If ``fold`` is given, it normalises the
    names before the distance is computed, and names that become empty are skipped.
    """
    valid_names = names.select("block", "name").dropna()
    folded = fold(F.col("name")) if fold else F.col("name")
    large_blocks = save(
        valid_names.groupBy("block")
        .count()
        .where(F.col("count") > _GATHERED_ROWS)
        .select("block")
    )
    pairs = _pair_small_blocks(
        balanced_join(valid_names, large_blocks, "block", "anti"), folded
    )
    if large_blocks.n_rows:
        signature_pairs = _pair_by_signatures(
            balanced_join(valid_names, large_blocks, "block", "semi"), folded
        )
        pairs = pairs.unionByName(signature_pairs.select(*pairs.columns))
    scored_pairs = pairs.select(
        "block",
        F.least("name_a", "name_b").alias("name_a"),
        F.greatest("name_a", "name_b").alias("name_b"),
        F.levenshtein("folded_a", "folded_b", MAX_EDITS).alias("distance"),
    )
    return scored_pairs.where(F.col("distance") >= 0)


def _pair_small_blocks(names: DataFrame, folded: Column) -> DataFrame:
    """Generate candidate pairs for small blocks with a single shuffle."""
    distinct_names = (
        names.repartition("block")
        .distinct()
        .withColumn("folded", folded)
        .where(F.col("folded") != "")
    )
    member = F.struct(
        "name", "folded", _letter_parities(F.col("folded")).alias("parities")
    )
    blocks = distinct_names.groupBy("block").agg(
        F.collect_list(member).alias("members")
    )
    exploded = blocks.select("*", F.posexplode("members").alias("place", "a"))
    pairs = exploded.select(
        "block", "a", F.explode(F.slice("members", 1, F.col("place"))).alias("b")
    )
    pair_columns = (
        F.col(side)[field].alias(f"{field}_{side}")
        for side in "ab"
        for field in ("name", "folded")
    )
    return pairs.where(_passes_parity_filter()).select("block", *pair_columns)


def _pair_by_signatures(names: DataFrame, folded: Column) -> DataFrame:
    """Generate candidate pairs for blocks of any size by joining on signatures."""
    distinct_names = save(names.distinct())
    non_singletons = with_group_aggregates(
        distinct_names, ["block"], block_size=F.count("*")
    ).where(F.col("block_size") > 1)
    # Signature rows carry an id instead of the name, which may be long. Materialize to keep the ids stable.
    names_with_ids = save(
        non_singletons.withColumns(
            {"folded": folded, "id": F.monotonically_increasing_id()}
        )
    ).frame
    distinct_names.discard()

    item = F.struct("id", _letter_parities(F.col("folded")).alias("parities"))
    items = names_with_ids.where(F.col("folded") != "").withColumn("item", item)
    is_hot = F.col("n_items") > F.col("crowded_from")
    refinement = BlockRefinement(
        is_hot, partial(_build_deletion_signatures, items), is_exact=True
    )
    candidates = pairs_sharing_signature(_build_segment_signatures(items), refinement)
    candidates = (
        candidates.where(_passes_parity_filter())
        .select("a.id", "b.id")
        .toDF("a", "b")
        .distinct()
    )
    pairs = join_pair_attributes(save(candidates), names_with_ids, "id").where(
        F.col("block_a") == F.col("block_b")
    )
    return pairs.withColumnRenamed("block_a", "block")


def _passes_parity_filter() -> Column:
    return (
        F.bit_count(F.col("a.parities").bitwiseXOR(F.col("b.parities")))
        <= 2 * MAX_EDITS
    )


def _build_segment_signatures(items: DataFrame) -> DataFrame:
    """Build the index and probe signatures for each name."""
    patterns = F.when(
        F.col("block_size") > _SMALL_BLOCK_SIZE,
        F.from_json(
            F.lit(json.dumps(_build_segment_patterns())), _SEGMENT_PATTERNS_TYPE
        ),
    )
    exploded = items.select("*", F.inline_outer(patterns))

    # Small blocks have no patterns, so every input except the block is null and ignored by the hash.
    length = F.length("folded") - F.col("longer_by")
    segments = [
        part
        for index in (0, 1)
        for part in _extract_segment(F.col("intact")[index], length)
    ]
    return exploded.select(
        F.xxhash64("block", length, *segments).alias("signature"),
        "item",
        F.coalesce("is_probe", F.lit(False)).alias("is_probe"),
        # Deletions produce about length squared signatures, so they only pay off above that many candidates per name.
        F.greatest(F.pow(length, 2), F.lit(_SMALL_BLOCK_SIZE)).alias("crowded_from"),
    )


def _build_deletion_signatures(items: DataFrame, crowded: DataFrame) -> DataFrame:
    """For names with a hot signature, build a signature for every variant with up to two characters deleted."""
    name = F.col("folded")
    past_end = F.length("folded") + 1

    def delete_char(text: Column, pos: Column) -> Column:
        return F.overlay(text, F.lit(""), pos, 1)

    def hash_deletion_variants(first_pos: Column) -> Column:
        positions = F.sequence(first_pos, past_end)
        return F.transform(
            positions,
            lambda second_pos: F.xxhash64(
                "block", delete_char(delete_char(name, first_pos), second_pos)
            ),
        )

    signatures = F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(1), past_end), hash_deletion_variants))
    )
    hot_items = items.join(crowded.select("item.id").distinct(), "id").repartition(
        get_shuffle_parallelism(items.sparkSession), "id"
    )
    return hot_items.select(F.explode(signatures).alias("signature"), "item")


def _letter_parities(name: Column) -> Column:
    """Return a bitmask with one bit per letter, set if its count is odd. An edit flips at most two bits."""

    def flip_bit(mask: Column, letter: Column) -> Column:
        return mask.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(letter) % 64)
        )

    return F.aggregate(F.split(name, ""), F.lit(0).cast("bigint"), flip_bit)


def _build_segment_patterns() -> list[dict]:
    """Enumerate the index and probe patterns: a length difference, and each intact segment with its shift."""
    patterns = {
        (False, 0, ((first, 0), (second, 0)))
        for first, second in combinations(range(_N_SEGMENTS), 2)
    }
    for edited_segments in combinations(range(_N_SEGMENTS), MAX_EDITS):
        for length_deltas in product((-1, 0, 1), repeat=MAX_EDITS):
            intact_segments = tuple(
                (
                    segment,
                    sum(
                        delta
                        for index, delta in zip(
                            edited_segments, length_deltas, strict=True
                        )
                        if index < segment
                    ),
                )
                for segment in range(_N_SEGMENTS)
                if segment not in edited_segments
            )
            if sum(length_deltas) >= 0:
                patterns.add((True, sum(length_deltas), intact_segments))
    return [
        dict(zip(("is_probe", "longer_by", "intact"), pattern, strict=True))
        for pattern in sorted(patterns)
    ]


def _extract_segment(segment: Column, length: Column) -> tuple[Column, Column]:
    """Return a segment's index and shifted substring, using the segment boundaries of a name of ``length``."""
    index, shift = segment[0], segment[1]
    start, end = (
        F.floor(boundary * length / _N_SEGMENTS).cast("int")
        for boundary in (index, index + 1)
    )
    return index, F.substr(F.col("folded"), start + shift + 1, end - start)
