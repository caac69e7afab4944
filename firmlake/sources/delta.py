"""Delta Lake tables. Requires a session configured with the Delta JAR and extension."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FORMAT = "delta"


@dataclass(frozen=True)
class DeltaTable:
    """The subset of the ``Table`` interface needed for a full refresh. Delta handles transactions and versioning."""

    spark: SparkSession
    path: str

    def run_id(self) -> None:
        """Return None: run ids are not recorded, so a restarted refresh rewrites the table."""

    def stamp(self) -> None:
        """Return None: there are no version stamps, so a database cannot track which version it has loaded."""

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.spark.read.load(self.path, FORMAT)

    def replace(self, frame: DataFrame, run_id: str | None = None) -> "DeltaTable":
        """Overwrite the table, creating a new version."""
        frame.write.save(self.path, FORMAT, mode="overwrite")
        return self
