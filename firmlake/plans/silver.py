"""Silver layer: bronze data with named, typed columns. Nothing is filtered, trimmed or deduplicated."""

from pyspark.sql import DataFrame

from firmlake.operators.lookup import sort_partitions_by_key
from firmlake.operators.relational import apply_layout, require_non_empty
from firmlake.plans.warehouse import Warehouse
from firmlake.registry import Dataset
from firmlake.sources.tables import Table


def to_silver(dataset: Dataset, bronze: DataFrame) -> DataFrame:
    """Convert each bronze row to the silver schema. Values that cannot be converted become null."""
    return apply_layout(bronze, dataset.silver_layout)


def store_silver(
    warehouse: Warehouse, dataset: Dataset, bronze: DataFrame, run_id: str | None = None
) -> Table:
    """Overwrite a silver table. Empty input indicates a failed delivery, so it raises and leaves the table intact."""
    silver = to_silver(dataset, require_non_empty(bronze, f"bronze/{dataset.name}"))
    return replace_silver(warehouse, dataset, silver, run_id)


def replace_silver(
    warehouse: Warehouse, dataset: Dataset, df: DataFrame, run_id: str | None = None
) -> Table:
    """Overwrite a silver table with typed rows, sorting partitions by company key so that updates avoid a full scan."""
    return warehouse.silver(dataset).replace(
        sort_partitions_by_key(df, "cnpj"), run_id=run_id
    )
