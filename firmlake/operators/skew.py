"""Joins and group aggregations that keep tasks balanced under data skew.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle. That
excludes the most common join here, rows against an aggregate, and AQE never splits a window partition. Hot keys
are therefore detected and handled explicitly.

Detection takes an extra scan, so pass inputs that are expensive to compute as a ``MaterializedFrame``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.scratch import MaterializedFrame, save

HOT_KEY_SETTING = "spark.firmlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 2_000
BROADCAST_SETTING = "spark.firmlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_SAMPLES_PER_HOT_KEY = 50
_SALT_COLUMN = "_salt"
_PACKED_KEY_COLUMN = "_key"

DataFrameLike = DataFrame | MaterializedFrame


def find_hot_keys(
    data: DataFrameLike, keys: Sequence[str], *, counted_in: str | None = None
) -> list[int]:
    """Return the hashes of keys with too many rows for a single task (``spark.firmlake.hotKeyRows``).

    Counts are estimated from a small sample of the key columns. This affects only partitioning, never query
    results, and any key cut off by ``MAX_HOT_KEYS`` accounts for less than 1/2000 of the table.

    If the input holds stored counts, one row per key, pass the count column as ``counted_in``. Sampling is then
    unnecessary, and Parquet statistics let the scan skip pages with no hot key.
    """
    if counted_in:
        counts = as_dataframe(data)
        hot_keys = counts.where(
            F.col(counted_in) >= get_hot_key_threshold(counts.sparkSession)
        ).orderBy(F.desc(counted_in))
        return [row[0] for row in hot_keys.select(F.xxhash64(*keys)).take(MAX_HOT_KEYS)]
    if _fits_single_task(data):
        return []
    df = as_dataframe(data)
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("fingerprint"))
        .count()
    )
    hot_keys = sample_counts.where(F.col("count") >= threshold * fraction).orderBy(
        F.desc("count")
    )
    return [row.fingerprint for row in hot_keys.take(MAX_HOT_KEYS)]


def estimate_counts(
    df: DataFrame, columns: Sequence[str], count_column: str
) -> MaterializedFrame:
    """Estimate value counts for several columns from a single small sample, for use with ``find_hot_keys``.

    Each result row has a value in one of the columns and null in the others.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / get_hot_key_threshold(df.sparkSession))
    sample = df.select(*columns).sample(fraction, seed=0)
    grouped = sample.groupingSets([[column] for column in columns], *columns)
    return save(
        grouped.agg((F.count("*") / fraction).cast("bigint").alias(count_column))
    )


def is_hot_key(keys: Sequence[Column | str], hot: Sequence[int]) -> Column:
    """Check whether a row's key hash is among those returned by ``find_hot_keys``."""
    return F.xxhash64(*keys).isin(list(hot))


def balanced_join(
    data: DataFrameLike,
    other: DataFrameLike,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Perform an equi-join that spreads the hot keys of ``data`` across tasks.

    If ``other`` is materialized and its measured size is small enough, it is broadcast. Otherwise, hot keys are
    salted and the matching rows of ``other`` are replicated; with no hot keys, this is a plain join. The salt is
    derived from the input partition ID, so it spreads even identical rows and is deterministic across task
    retries. Pass ``hot`` to reuse an earlier ``find_hot_keys`` result.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A {how} join cannot be salted")
    keys = [on] if isinstance(on, str) else list(on)
    left, right = as_dataframe(data), as_dataframe(other)
    if isinstance(other, MaterializedFrame) and fits_broadcast(
        left.sparkSession, other.n_bytes
    ):
        return equi_join(left, F.broadcast(right), keys, how, null_safe=null_safe)

    hot = find_hot_keys(data, keys) if hot is None else hot
    if not hot:
        return equi_join(left, right, keys, how, null_safe=null_safe)

    n_salts = get_shuffle_parallelism(left.sparkSession)
    right_is_hot = is_hot_key(
        [F.col(key).try_cast(left.schema[key].dataType) for key in keys], hot
    )
    left = left.withColumn(
        _SALT_COLUMN,
        F.when(is_hot_key(keys, hot), F.spark_partition_id() % n_salts).otherwise(0),
    )
    right = right.withColumn(
        _SALT_COLUMN,
        F.explode(F.sequence(F.lit(0), F.when(right_is_hot, n_salts - 1).otherwise(0))),
    )
    return equi_join(left, right, [*keys, _SALT_COLUMN], how, null_safe=null_safe).drop(
        _SALT_COLUMN
    )


def equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, *, null_safe: bool
) -> DataFrame:
    """Join on ``keys``, keeping one copy of the key columns. With ``null_safe``, null keys match each other."""
    if not null_safe:
        return left.join(right, list(keys), how)
    packed_key = F.struct(*keys)
    right = right.withColumn(_PACKED_KEY_COLUMN, packed_key).drop(*keys)
    return (
        left.withColumn(_PACKED_KEY_COLUMN, packed_key)
        .join(right, _PACKED_KEY_COLUMN, how)
        .drop(_PACKED_KEY_COLUMN)
    )


def join_pair_attributes(
    pairs: MaterializedFrame, items: DataFrame, key: str
) -> DataFrame:
    """Join the item columns onto both sides of each (``a``, ``b``) pair, suffixed with ``_a`` and ``_b``."""
    joined = pairs.frame
    for side in ("a", "b"):
        renamed = items.toDF(
            *(side if name == key else f"{name}_{side}" for name in items.columns)
        )
        joined = balanced_join(joined, renamed, side, hot=find_hot_keys(pairs, [side]))
    return joined


def with_group_aggregates(
    data: DataFrameLike, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row, like an unordered window. Null keys form their own group.

    Regular groups use a window. Rows in hot groups are never shuffled: they are pre-aggregated map-side, and the
    results (at most ``MAX_HOT_KEYS`` rows) are joined back with a broadcast join.
    """
    df = as_dataframe(data)
    hot = find_hot_keys(data, keys)
    window_columns = {
        name: aggregate.over(Window.partitionBy(*keys))
        for name, aggregate in aggregates.items()
    }
    if not hot:
        return df.withColumns(window_columns)
    hot_df = df.where(is_hot_key(keys, hot))
    hot_aggregates = hot_df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    hot_df = equi_join(
        hot_df, F.broadcast(hot_aggregates), keys, "left", null_safe=True
    )
    return (
        df.where(~is_hot_key(keys, hot)).withColumns(window_columns).unionByName(hot_df)
    )


def fits_broadcast(spark: SparkSession, n_bytes: int | None) -> bool:
    """Check whether a measured size is known and within the broadcast threshold."""
    return n_bytes is not None and n_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which work is worth spreading across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions needed to use the whole cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def as_dataframe(data: DataFrameLike) -> DataFrame:
    """Unwrap a ``MaterializedFrame``, or return a plain DataFrame unchanged."""
    return data.frame if isinstance(data, MaterializedFrame) else data


def _fits_single_task(data: DataFrameLike) -> bool:
    """Check whether the input is too small for skew to matter, by row count or Spark's auto-broadcast threshold."""
    if isinstance(data, MaterializedFrame):
        return data.n_rows < get_hot_key_threshold(data.frame.sparkSession)
    plan = data._jdf.queryExecution().optimizedPlan()
    return plan.stats().sizeInBytes() <= plan.conf().autoBroadcastJoinThreshold()
