"""Shared sources, sinks and lifecycle management for streaming queries."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firmlake import folders
from firmlake.changes.feeds import parse_change_feed
from firmlake.operators.skew import get_shuffle_parallelism
from firmlake.registry import Dataset
from firmlake.scratch import MaterializedFrame, save
from firmlake.sources.tables import Table

_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Defaults for streaming queries; values set on the session take precedence.
_ROCKSDB_SETTINGS = {
    _PROVIDER_SETTING: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With fallocate enabled, every open state store preallocates megabytes of disk regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Use one state store per partition instead of four for stream-stream joins. Requires RocksDB.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming query that maintains it.

    The checkpoint is stored with the table, so a query that is redefined and restarted, in this or another
    application, resumes where it stopped.
    """

    spark: SparkSession
    path: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def has_progress(self) -> bool:
        """Return whether a checkpoint exists, meaning the query has been started before."""
        return bool(folders.list_names(self.spark, self._progress))

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with a trigger, such as ``processingTime="1 minute"`` or ``availableNow=True``."""
        with _temporary_conf_defaults(self.spark, _state_settings(self.spark)):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=self._progress
            )

    @property
    def _progress(self) -> str:
        return f"{self.path}/_progress"


def process_available(*tables: LiveTable) -> None:
    """Run the tables' queries concurrently until all available data is processed, then stop them."""
    queries = [table.start(availableNow=True) for table in tables]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def read_row_stream(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """Stream a dataset's raw positional rows from Parquet files in a folder and its subfolders."""
    return _read_parquet_stream(spark, folder, dataset.raw_schema)


def read_change_stream(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """Stream a dataset's change feed as named, typed columns from Parquet files in a folder and its subfolders."""
    return parse_change_feed(
        _read_parquet_stream(spark, folder, dataset.feed_schema), dataset.full_layout
    )


def append_to(df: DataFrame, path: str) -> LiveTable:
    """Append a stream to a Parquet table. Spark's file sink guarantees exactly-once output."""
    spark = df.sparkSession
    writer = df.writeStream.format("parquet").option("path", path)
    return LiveTable(
        spark, path, writer, lambda: spark.read.schema(df.schema).parquet(path)
    )


def upsert_into(
    agg_df: DataFrame,
    table: Table,
    key_columns: Sequence[str],
    transform: Callable[[MaterializedFrame], DataFrame] | None = None,
) -> LiveTable:
    """Keep a table in sync with a streaming aggregate by upserting the keys changed in each micro-batch.

    ``transform`` optionally converts the updated aggregates to table rows. Batches contain full aggregate values
    rather than deltas, so replaying a batch after a failure is idempotent.
    """
    spark = agg_df.sparkSession
    if not table.exists():
        table.replace(spark.range(0).select().to(agg_df.schema.toNullable()))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if transform is None:
            table.replace_keys(batch_df, key_columns)
            return
        # Evaluating the batch commits its state, so it must be materialized exactly once and in full.
        materialized = save(batch_df)
        table.replace_keys(transform(materialized), key_columns)
        materialized.discard()

    return LiveTable(
        spark,
        table.path,
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.read,
    )


def _read_parquet_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)


def _state_settings(spark: SparkSession) -> dict[str, str]:
    store_conf = (
        _ROCKSDB_SETTINGS
        if spark.conf.get(_PROVIDER_SETTING, _ROCKSDB_PROVIDER) == _ROCKSDB_PROVIDER
        else {}
    )
    return {**store_conf, "spark.sql.shuffle.partitions": _state_partitions(spark)}


def _state_partitions(spark: SparkSession) -> str:
    """Return the number of state partitions: one per core in local mode, more on a cluster.

    Each partition has its own state store, and the count is fixed for the lifetime of the checkpoint.
    """
    sc = spark.sparkContext
    return str(
        sc.defaultParallelism
        if sc.master.startswith("local")
        else get_shuffle_parallelism(spark)
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the session has not set. A query copies them at startup, so they need not persist."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
