"""Merge a batch of changes into the silver and gold layers.

Write and shuffle volume scale with batch size rather than table size. So does read volume when the batch has few keys.
"""

from pyspark.sql import DataFrame

from firmlake.changes.feeds import is_delete, get_latest_changes, parse_change_feed
from firmlake.concurrency import run_concurrently
from firmlake.plans.gold import DEFAULT_RULES, BusinessRules, build_gold
from firmlake.plans.warehouse import Warehouse
from firmlake.registry import COMPANIES, FEED_COLUMNS, PARTNERS, Dataset
from firmlake.scratch import MaterializedFrame, save
from firmlake.sources.tables import TOMBSTONE_COLUMN, Table


def merge_changes(warehouse: Warehouse, dataset: Dataset, feed: DataFrame) -> Table:
    """Atomically merge a batch of upserts and deletes into a silver table.

    Only the batch's latest change per key is applied: a delete removes all rows for the key, and any other kind
    replaces them with the single new row. Changes with a null company key are ignored. Silver stores no change
    timestamps, so batches must be merged in order. Merging a batch is idempotent.
    """
    latest = get_latest_changes(
        parse_change_feed(feed, dataset.silver_layout).dropna(subset="cnpj"),
        dataset.key,
    )
    return warehouse.silver(dataset).patch(
        latest.withColumn(TOMBSTONE_COLUMN, is_delete()).drop(*FEED_COLUMNS),
        dataset.key,
    )


def update_gold(
    warehouse: Warehouse,
    company_feed: DataFrame,
    partner_feed: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> MaterializedFrame:
    """Merge both feeds into silver, recompute gold for the affected keys, and return those keys.

    The updated gold table matches a full rebuild. Every step is idempotent, so a failed call can be safely retried.
    """
    feed_keys = (
        company_feed.select("_c0").union(partner_feed.select("_c0")).toDF("cnpj")
    )
    affected_keys, companies, partners = run_concurrently(
        warehouse.spark,
        lambda: save(feed_keys.dropna().distinct()),
        lambda: merge_changes(warehouse, COMPANIES, company_feed),
        lambda: merge_changes(warehouse, PARTNERS, partner_feed),
    )
    recomputed = build_gold(
        companies.read_keys(affected_keys), partners.read_keys(affected_keys), rules
    )
    warehouse.gold.replace_keys(recomputed, ["cnpj"], removed=affected_keys.frame)
    return affected_keys
