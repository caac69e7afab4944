"""Character shingling and MinHash locality-sensitive hashing (LSH) for lines of text."""

import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm import arrays
from firmlake.llm.corpus import sanitize_text
from firmlake.llm.staging import setting

_CHAR_BYTES = 4
_LOW_BITS_MASK = (1 << 31) - 1
_SHORT_LINE_SHINGLES = 64
_BAND_GROUPS = 2
# Text chunk size. Every hash function scans all shingles in a chunk, so they should fit in the CPU cache.
_CACHED_BYTES = 1 << 16


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Settings for matching lines whose ``shingle_chars``-character shingles reach Jaccard similarity ``threshold``.

    Matches have no false positives. With the default bands, a pair exactly at the threshold is found with probability
    over 0.99, and a pair at 0.85 with 0.999. Each tile compares two sets of about ``strip_lines`` lines.

    Like every other step, signatures use built-in aggregations, so executors do not need Python. If ``builtin_only``
    is false, they are computed on Arrow batches, which is somewhat faster.
    """

    shingle_chars: int = 7
    threshold: float = 0.8
    n_bands: int = 16
    band_rows: int = 5
    strip_lines: int = 256
    builtin_only: bool = True

    def __post_init__(self):
        if self.n_bands not in range(_BAND_GROUPS, 33, _BAND_GROUPS):
            raise ValueError("There must be an even number of bands, up to 32")


def shingle_hashes(line_col: str, config: LineSimilarityConfig) -> Column:
    """Return a 64-bit hash of each shingle in a line. A line shorter than the shingle size is a single shingle."""

    def hash_shingles(chars: Column) -> Column:
        starts = _shingle_starts(chars, F.lit(_CHAR_BYTES), config)
        return F.transform(
            starts, lambda start: F.xxhash64(_extract_shingle(chars, start, config))
        )

    # Bind the line to a lambda variable, because a binary column would be copied in full for every shingle.
    return F.transform(F.array(_encode_fixed_width(line_col)), hash_shingles)[0]


def with_buckets(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Replace ``line`` with its LSH ``buckets``, one nullable key per band. The other columns must form a unique key.

    Extra bands that apply to only some lines come last and are omitted from the arrays of the other lines.
    """
    if config.builtin_only:
        # Nothing here can overflow, and ANSI checks cost more than the multiplication. The input keeps its own checks.
        with setting(lines.sparkSession, "spark.sql.ansi.enabled", "false"):
            return _aggregate_buckets(lines, config)

    def compute_buckets(texts: pa.Array) -> pa.Array:
        keys = np.concatenate(
            [
                _compute_band_keys(texts[rows], config)
                for rows in arrays.iter_chunks(texts, _CACHED_BYTES)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * config.n_bands, keys.ravel()
        )

    return lines.withColumn(
        "buckets", arrays.apply_text_udf(compute_buckets, "line", "array<long>")
    ).drop("line")


def _compute_band_keys(lines: pa.Array, config: LineSimilarityConfig) -> np.ndarray:
    padded = [line.ljust(config.shingle_chars, "\n") for line in lines.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    starts = arrays.lengths_to_offsets([len(line) for line in padded])
    n_shingles = np.diff(starts) - config.shingle_chars + 1
    hashes = arrays.hash_windows(
        code_points.astype(np.uint64), config.shingle_chars
    ).astype(np.uint32)
    hashes, offsets = (
        hashes[arrays.concat_ranges(starts[:-1], n_shingles)],
        arrays.lengths_to_offsets(n_shingles)[:-1],
    )
    multipliers = arrays.generate_odd_multipliers(
        config.n_bands * config.band_rows
    ).astype(np.uint32)
    signatures = np.stack(
        [
            np.minimum.reduceat(hashes * multiplier, offsets)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return arrays.band_keys(signatures, config.n_bands)


def _aggregate_buckets(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Compute MinHash buckets in three aggregations, with no shuffle if lines are partitioned by their other columns.

    Bands are split into two groups. Each shingle is hashed to one signature row of one group, and each row computes
    one minimum per band of its group over only its own shingles. This divides the work by the total number of rows.
    Lines with few distinct shingles may share none in a given row, so they also get extra bands in which every row
    covers all shingles.
    """
    key_cols = [name for name in lines.columns if name != "line"]
    n_rows = _BAND_GROUPS * config.band_rows
    rng = random.Random(0)
    multipliers = {
        f"band_{band}": rng.getrandbits(31) | 1
        for band in range(config.n_bands // _BAND_GROUPS)
    }
    min_exprs = [
        F.min((F.col("value") * multiplier).bitwiseAND(_LOW_BITS_MASK)).alias(band)
        for band, multiplier in multipliers.items()
    ]
    min_hashes = (
        _assign_shingles_to_rows(lines, n_rows, config)
        .groupBy("row", *key_cols)
        .agg(*min_exprs)
    )
    # "row" is the first key above. If last, a line's rows would take adjacent Spark hash map slots and often collide.

    group = F.floor(F.col("row") / config.band_rows).alias("group")
    bands = min_hashes.groupBy(group, *key_cols).agg(
        *(F.bit_xor(F.xxhash64("row", band)).alias(band) for band in multipliers)
    )
    base_bands, extra_bands = (
        [
            F.max(F.when(F.col("group") == group_id, F.col(band)))
            for group_id in group_ids
            for band in multipliers
        ]
        for group_ids in (range(_BAND_GROUPS), range(-_BAND_GROUPS, 0))
    )
    buckets = F.when(extra_bands[0].isNull(), F.array(*base_bands)).otherwise(
        F.array(*base_bands, *extra_bands)
    )
    return bands.groupBy(*key_cols).agg(buckets.alias("buckets"))


def _assign_shingles_to_rows(
    lines: DataFrame, n_rows: int, config: LineSimilarityConfig
) -> DataFrame:
    """Assign each shingle a hash ``value`` and a signature ``row``.

    Lines with few distinct shingles also emit each shingle once per extra row, numbered downwards from -1.

    Higher-order functions are avoided because they interrupt whole-stage code generation, and every use of ``chars``
    outside generated code copies the whole line.
    """
    chars, few_shingles, start, pass_index = map(
        F.col, ("chars", "few", "start", "reading")
    )
    is_short = F.length(chars) <= _short_line_max_bytes(config)
    # A line has at least as many distinct shingles as its prefix, so most lines can be ruled out without a full scan.
    prefix = F.left(
        sanitize_text("line"), F.lit(2 * _SHORT_LINE_SHINGLES + config.shingle_chars)
    )
    may_have_few = (
        ~is_short
        & _is_repetitive(chars, config)
        & (F.size(_distinct_shingles(prefix, config)) <= _SHORT_LINE_SHINGLES)
    )
    distinct_shingles = F.when(
        may_have_few, _distinct_shingles(sanitize_text("line"), config)
    )
    encoded = lines.withColumn("chars", _encode_fixed_width("line")).withColumn(
        "listed", distinct_shingles
    )
    encoded = encoded.withColumn(
        "few",
        F.when(
            F.array_size("listed") <= _SHORT_LINE_SHINGLES, F.array_join("listed", "")
        ),
    )

    # Replace a repetitive line with the concatenation of its distinct shingles.
    passes = encoded.withColumns(
        {
            "chars": F.when(few_shingles.isNull(), chars).otherwise(
                _encode_fixed_width("few")
            ),
            "step": F.when(few_shingles.isNull(), _CHAR_BYTES).otherwise(
                _CHAR_BYTES * config.shingle_chars
            ),
            "n_readings": F.when(is_short | few_shingles.isNotNull(), n_rows).otherwise(
                0
            ),
        }
    )
    passes = passes.withColumn("reading", F.explode(F.sequence(F.lit(0), "n_readings")))

    shingles = passes.withColumn(
        "start", F.explode(_shingle_starts(chars, F.col("step"), config))
    )
    shingle_hash = F.xxhash64(pass_index, _extract_shingle(chars, start, config))
    assigned_row = F.shiftright(F.shiftrightunsigned("hash", 40) * n_rows, 24)
    row = F.when(pass_index == 0, assigned_row).otherwise(-pass_index)
    value = F.col("hash").bitwiseAND(_LOW_BITS_MASK)
    return shingles.withColumn("hash", shingle_hash).withColumns(
        {"row": row, "value": value}
    )


def _distinct_shingles(line: Column, config: LineSimilarityConfig) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{config.shingle_chars}}}))."))
    )


def _short_line_max_bytes(config: LineSimilarityConfig) -> int:
    return _CHAR_BYTES * (_SHORT_LINE_SHINGLES + config.shingle_chars - 1)


def _is_repetitive(chars: Column, config: LineSimilarityConfig) -> Column:
    """Check whether a line's middle shingle recurs shortly after, as in a separator line of dashes."""
    middle = _CHAR_BYTES * F.floor(F.length(chars) / (2 * _CHAR_BYTES)) + 1
    return F.contains(
        F.substring(chars, middle + _CHAR_BYTES, _short_line_max_bytes(config)),
        _extract_shingle(chars, middle, config),
    )


def _encode_fixed_width(line_col: str) -> Column:
    """Encode a line as fixed-width UTF-32 so that extracting a shingle takes constant time."""
    return F.encode(sanitize_text(line_col), "UTF-32")


def _shingle_starts(
    chars: Column, step: Column, config: LineSimilarityConfig
) -> Column:
    last_start = F.greatest(
        F.lit(1), F.length(chars) - _CHAR_BYTES * config.shingle_chars + 1
    )
    return F.sequence(F.lit(1), last_start, step)


def _extract_shingle(
    chars: Column, start: Column, config: LineSimilarityConfig
) -> Column:
    return F.substring(chars, start, _CHAR_BYTES * config.shingle_chars)
