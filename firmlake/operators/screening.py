"""Bloom filtering to keep unmatched rows out of a join's shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.scratch import MaterializedFrame, save

_MAX_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, other: MaterializedFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may be in ``other`` and definite non-matches.

    Each key in ``other`` sets three bits in a size-capped, broadcast Bloom filter. False positives increase beyond
    roughly ten million keys, but there are no false negatives. Key types must match on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = (
        F.shiftrightunsigned(key_hash, 18) % min(max(other.n_rows, 1), _MAX_WORDS)
    ).alias("_word")
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)

    bloom_filter = save(
        other.frame.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    )
    joined = df.select("*", word_index).join(
        F.broadcast(bloom_filter.frame), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.where(may_match).select(*df.columns), joined.where(~may_match).select(
        *df.columns
    )
