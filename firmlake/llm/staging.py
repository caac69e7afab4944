"""Materialize intermediate results for jobs whose shuffles are as large as the corpus."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from firmlake.scratch import MaterializedFrame, save


def materialize(frame: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Write a DataFrame to shared scratch storage and have Spark clean up its shuffle files.

    Otherwise the files remain until garbage collection, and a job needs enough disk for all its shuffles at once.
    They are never needed for recovery, since the saved result has no lineage.
    """
    with setting(
        frame.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return save(frame, **metrics)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
