"""Key lookups that use predicate pushdown to avoid a full table scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.scratch import MaterializedFrame

# Above this many keys, a lookup reads most of the table's pages anyway.
MAX_PUSHDOWN_KEYS = 1_000


def sort_partitions_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort within partitions, without a shuffle, so that each key spans only one or two pages per Parquet file."""
    return df.sortWithinPartitions(key)


def prefilter_by_keys(df: DataFrame, batch: MaterializedFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose key, null included, is in ``batch``. The caller must still join with it.

    The keys of a small batch are pushed down as a scan filter, which lets Parquet skip row groups and pages.
    """
    if batch.n_rows > MAX_PUSHDOWN_KEYS:
        return df
    batch_keys = {row[key] for row in batch.frame.select(key).collect()}
    is_in_batch = F.col(key).isin(sorted(batch_keys - {None}))
    return df.where(is_in_batch | F.isnull(key) if None in batch_keys else is_in_batch)
