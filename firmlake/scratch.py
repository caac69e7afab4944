"""Materialize intermediate results to shared scratch storage so that they survive executor loss."""

import math
import tempfile
import uuid
from dataclasses import dataclass, replace
from functools import cache
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmlake import folders
from firmlake.functions.aggregates import total_bytes

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"firmlake-{uuid.uuid4().hex}"
_SMALL_FILE_BYTES = 4 << 20


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this run's scratch folder under ``spark.checkpoint.dir``."""
    return f"{_run_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch folder. DataFrames returned by jobs cannot be read afterwards."""
    _delete_path(spark, _run_folder(spark))


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame materialized to scratch storage, with its size and the metrics observed during the write."""

    frame: DataFrame
    n_rows: int
    n_bytes: int | None
    metrics: dict[str, Any]
    _path: str

    def select(self, *columns: Column | str) -> Self:
        """Select or rename columns. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def discard(self) -> None:
        """Delete the files written by ``save``. Call only when ``frame`` is no longer needed."""
        _delete_path(self.frame.sparkSession, self._path)


def save(frame: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Materialize a DataFrame to scratch storage and truncate its lineage.

    Parquet is used instead of ``checkpoint()`` because downstream steps can then prune columns, and the
    planner sees the actual size instead of an estimate that compounds across loop iterations.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, "step")
    size_metrics = {"n_rows": F.count("*"), "n_bytes": total_bytes(frame.schema)}
    observed = write_measured(
        _coalesce_small_result(frame), path, **size_metrics, **metrics
    )
    materialized = spark.read.schema(frame.schema).parquet(path)
    return MaterializedFrame(
        materialized, observed.pop("n_rows"), observed.pop("n_bytes"), observed, path
    )


def write_measured(frame: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Write Parquet files to a new path and return the aggregate metrics computed in the same pass."""
    observation = Observation()
    frame.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    ).write.parquet(path)
    return dict(observation.get)


def _coalesce_small_result(frame: DataFrame) -> DataFrame:
    """Repartition a small result to avoid writing many small files when AQE partition coalescing is disabled.

    Upstream stages keep their parallelism. Nondeterministic plans are not reshuffled, as a retry could change rows.
    """
    conf = frame.sparkSession.conf
    if conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        return frame
    plan = frame._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()
    n_files = math.ceil(
        sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
        / _SMALL_FILE_BYTES
    )
    is_overpartitioned = 4 * n_files < int(conf.get("spark.sql.shuffle.partitions"))
    return (
        frame.repartition(max(1, n_files))
        if is_overpartitioned and plan.deterministic()
        else frame
    )


def _run_folder(spark: SparkSession) -> str:
    scratch_root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        scratch_root = f"file:{_local_temp_folder().name}"
    return f"{scratch_root.rstrip('/')}/{_RUN_FOLDER}"


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="firmlake-", ignore_cleanup_errors=True)


def _delete_path(spark: SparkSession, own_path: str) -> None:
    file_system, hadoop_path = folders.resolve_path(spark, own_path)
    file_system.delete(hadoop_path, True)
