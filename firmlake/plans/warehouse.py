"""Storage locations of the bronze, silver and gold tables."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from firmlake.registry import Dataset
from firmlake.scratch import scratch_path
from firmlake.sources.delta import DeltaTable
from firmlake.sources.tables import Table

GOLD_TABLE = "resultado_final"


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under one root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at ``root``, defaulting to a new, empty one in this run's scratch directory."""
        return cls(spark, root or scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Resolve a path relative to the warehouse root."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Return the table at a path relative to the warehouse root."""
        return Table(self.spark, self.path(name))

    def bronze(self, dataset: Dataset) -> Table:
        """Return a dataset's bronze table: raw data in positional string columns."""
        return self.table(f"bronze/{dataset.name}")

    def silver(self, dataset: Dataset) -> Table:
        """Return a dataset's silver table, with named, typed columns."""
        return self.table(f"silver/{dataset.name}")

    @property
    def gold(self) -> Table:
        """The gold table of company indicators."""
        return self.table(f"gold/{GOLD_TABLE}")


class DeltaWarehouse(Warehouse):
    """A warehouse of Delta Lake tables that other tools can read. Supports full refreshes only."""

    def table(self, name: str) -> DeltaTable:
        """Return the Delta table at a path relative to the warehouse root."""
        return DeltaTable(self.spark, self.path(name))
