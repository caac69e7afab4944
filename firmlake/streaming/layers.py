"""Silver and gold tables, updated incrementally as partner files and rows arrive."""

from pyspark.sql import DataFrame

from firmlake.operators.lookup import sort_partitions_by_key, prefilter_by_keys
from firmlake.operators.relational import apply_layout, add_flag, project_output
from firmlake.operators.skew import balanced_join
from firmlake.plans.gold import (
    DEFAULT_RULES,
    GOLD_COLUMNS,
    BusinessRules,
    build_initial_gold,
    summarize_partners,
)
from firmlake.plans.warehouse import Warehouse
from firmlake.registry import Dataset
from firmlake.scratch import MaterializedFrame, save
from firmlake.sources.delimited import EXTRACTED_DIALECT, Dialect, watch_delimited
from firmlake.streaming.runner import LiveTable, append_to, upsert_into


def live_silver(
    warehouse: Warehouse,
    dataset: Dataset,
    folder: str,
    dialect: Dialect = EXTRACTED_DIALECT,
) -> LiveTable:
    """Ingest each dataset file exactly once as it lands in a folder, appending typed rows with the file name."""
    raw_df = watch_delimited(
        warehouse.spark, folder, dataset.suffix, dataset.width, dialect
    )
    typed_df = apply_layout(raw_df, dataset.silver_layout, keep=["file_name"])
    return append_to(typed_df, warehouse.path(f"live/{dataset.name}"))


def live_gold(
    warehouse: Warehouse,
    companies: DataFrame,
    partners: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> LiveTable:
    """Maintain the gold table from static company data and a stream of partner rows.

    The table is initialized with zero partners for every company. State holds one summary per key, and each
    micro-batch looks up and upserts only the companies whose summary changed.
    """
    companies = save(
        sort_partitions_by_key(companies.select("cnpj", "cod_porte"), "cnpj")
    ).frame
    gold = warehouse.table("live/gold")
    if not gold.exists():
        gold.replace(build_initial_gold(companies, rules))

    def build_gold_rows(summaries: MaterializedFrame) -> DataFrame:
        joined_df = balanced_join(
            prefilter_by_keys(companies, summaries, "cnpj"), summaries, "cnpj"
        )
        return project_output(
            add_flag(joined_df, "doc_alvo", rules.is_target()), GOLD_COLUMNS
        )

    return upsert_into(
        summarize_partners(partners, rules), gold, ["cnpj"], build_gold_rows
    )
