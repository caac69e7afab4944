"""Backfill a live table from historical data in batches, so that a failure loses at most one batch of work."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firmlake import folders
from firmlake.scratch import scratch_path
from firmlake.sources.landing import restore_text_files
from firmlake.streaming.runner import LiveTable, process_available

N_BATCHES = 3


class Replay:
    """Files staged in scratch storage and moved in batches to ``inbox``, the stream's source directory."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._waiting = scratch_path(spark, "waiting")
        self.inbox = folders.make_folder(spark, scratch_path(spark, "inbox"))

    @classmethod
    def of_rows(cls, df: DataFrame) -> "Replay":
        """Stage all rows of a DataFrame, unchanged, as Parquet files to be delivered in storage order."""
        replay = cls(df.sparkSession)
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / N_BATCHES)).parquet(
            replay._waiting
        )
        return replay

    @classmethod
    def of_text_files(cls, lines: DataFrame) -> "Replay":
        """Rebuild text files from their lines and stage them for delivery in file name order."""
        replay = cls(lines.sparkSession)
        restore_text_files(lines, replay._waiting)
        return replay

    def deliver(self, remaining_batches: int) -> None:
        """Move the next batch to the inbox, dividing the staged files evenly across ``remaining_batches``."""
        staged_files = folders.list_names(self._spark, self._waiting)
        for name in staged_files[: math.ceil(len(staged_files) / remaining_batches)]:
            folders.move(self._spark, f"{self._waiting}/{name}", f"{self.inbox}/{name}")


def run_replays(replays: Sequence[Replay], *tables: LiveTable) -> None:
    """Deliver the batches in order. After each one, the streams resume from their checkpoints, catch up and stop."""
    for table in tables:
        if table.has_progress():
            raise ValueError(
                f"{table.path} has been fed before; a replay would deliver its rows twice"
            )
    for remaining_batches in range(N_BATCHES, 0, -1):
        for replay in replays:
            replay.deliver(remaining_batches)
        process_available(*tables)
