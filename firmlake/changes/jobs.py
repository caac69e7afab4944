"""Job entry points for running diffs, merges and history builds on a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.changes.backfill import compute_daily_totals, overwrite_date_range
from firmlake.changes.erasure import erase_former_partner_data
from firmlake.changes.feeds import parse_change_feed
from firmlake.changes.history import build_history, find_conflicts, join_size_as_of
from firmlake.changes.merge import merge_changes, update_gold
from firmlake.changes.releases import (
    diff_companies,
    diff_gold,
    diff_partners,
    explain_target_changes,
)
from firmlake.changes.star import StarSchema
from firmlake.concurrency import run_concurrently
from firmlake.operators.relational import apply_layout, join_summary, fill_defaults
from firmlake.plans.gold import build_gold
from firmlake.plans.silver import replace_silver, to_silver
from firmlake.plans.warehouse import Warehouse
from firmlake.registry import COMPANIES, PARTNERS, Dataset
from firmlake.sources.extracts import Extracts


def company_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies added, removed or changed in the current release, with the names of the changed fields."""
    extracts = Extracts(spark, data_dir)
    prior = apply_layout(extracts.table("prior_companies"), COMPANIES.text_layout)
    return diff_companies(
        prior, apply_layout(extracts.table("raw_companies"), COMPANIES.text_layout)
    )


def partner_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partners who joined a company, left one or changed roles between the two releases."""
    extracts = Extracts(spark, data_dir)
    return diff_partners(extracts.prior_partners(), extracts.partners())


def gold_version_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write both releases as consecutive gold table versions and return the companies whose indicators differ."""
    extracts = Extracts(spark, data_dir)
    gold = Warehouse.at(spark, warehouse_dir).gold
    old_version = gold.replace(
        build_gold(extracts.prior_companies(), extracts.prior_partners())
    ).version()
    gold.replace(build_gold(extracts.companies(), extracts.partners()))
    return diff_gold(gold.read(old_version), gold.read())


def target_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies that gained or lost the target flag between the two releases, with the reason."""
    extracts = Extracts(spark, data_dir)
    return explain_target_changes(
        extracts.prior_companies(),
        extracts.prior_partners(),
        extracts.companies(),
        extracts.partners(),
    )


def company_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes that insert an existing company, or update or delete a nonexistent one."""
    extracts = Extracts(spark, data_dir)
    return find_conflicts(
        parse_change_feed(extracts.feed(COMPANIES), COMPANIES.full_layout),
        extracts.companies(),
    )


def merge_company_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the current release's companies to silver, then merge in the company change feed."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    _write_silver_release(warehouse, extracts, COMPANIES)
    return merge_changes(warehouse, COMPANIES, extracts.feed(COMPANIES)).read()


def merge_partner_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the current release's partners to silver, then merge in the partner change feed on the partnership key."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    _write_silver_release(warehouse, extracts, PARTNERS)
    return merge_changes(warehouse, PARTNERS, extracts.feed(PARTNERS)).read()


def incremental_gold_update(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write gold for the current release, then apply both feeds incrementally. ``touched`` flags recomputed rows."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    run_concurrently(
        spark,
        lambda: _write_silver_release(warehouse, extracts, COMPANIES),
        lambda: _write_silver_release(warehouse, extracts, PARTNERS),
        lambda: warehouse.gold.replace(
            build_gold(extracts.companies(), extracts.partners())
        ),
    )

    affected_keys = update_gold(
        warehouse, extracts.feed(COMPANIES), extracts.feed(PARTNERS)
    )
    flagged = join_summary(
        warehouse.gold.read(),
        affected_keys.select("cnpj", F.lit(True).alias("touched")),
        "cnpj",
    )
    return fill_defaults(flagged, {"touched": False})


def company_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of name, capital and size for each changed company."""
    changes = parse_change_feed(
        Extracts(spark, data_dir).feed(COMPANIES), COMPANIES.text_layout
    )
    return (
        Warehouse.at(spark, warehouse_dir)
        .table("silver/company_history")
        .replace(build_history(changes))
        .read()
    )


def partner_changes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the company's size code as of each partner change."""
    extracts = Extracts(spark, data_dir)
    partner_changes = parse_change_feed(extracts.feed(PARTNERS), PARTNERS.full_layout)
    company_changes = parse_change_feed(extracts.feed(COMPANIES), COMPANIES.full_layout)
    return join_size_as_of(partner_changes, company_changes, extracts.companies())


def backfill_daily_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill end-of-day gold totals for each day in the feeds, optionally limited to a date range."""
    extracts = Extracts(spark, data_dir)
    table = Warehouse.at(spark, warehouse_dir).table("gold/daily_totals")
    feeds = (
        parse_change_feed(extracts.feed(dataset), dataset.silver_layout)
        for dataset in (COMPANIES, PARTNERS)
    )
    totals = compute_daily_totals(extracts.companies(), extracts.partners(), *feeds)
    return overwrite_date_range(table, totals, first_day, last_day).read()


def registry_star_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load both releases into a star schema with stable surrogate keys and return denormalized partnership facts."""
    extracts = Extracts(spark, data_dir)
    star = StarSchema(Warehouse.at(spark, warehouse_dir))
    star.load("prior", extracts.prior_companies(), extracts.prior_partners())
    star.load("current", extracts.companies(), extracts.partners())
    return star.report()


def erase_former_partners(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the prior release's partners to retained bronze and silver tables, then anonymize former partners."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    retained = Warehouse(spark, warehouse.path("retained"))
    raw_partners = extracts.prior_bronze(PARTNERS)
    bronze, silver = run_concurrently(
        spark,
        lambda: retained.bronze(PARTNERS).replace(raw_partners),
        lambda: replace_silver(retained, PARTNERS, to_silver(PARTNERS, raw_partners)),
    )
    erase_former_partner_data(
        bronze, silver, extracts.partners(), retained.table("erasures")
    )
    return silver.read()


def _write_silver_release(
    warehouse: Warehouse, extracts: Extracts, dataset: Dataset
) -> None:
    replace_silver(warehouse, dataset, to_silver(dataset, extracts.bronze(dataset)))
