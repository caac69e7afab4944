"""Build and run all live tables derived from the company and partner change feeds."""

from firmlake.plans.warehouse import Warehouse
from firmlake.registry import COMPANIES, PARTNERS
from firmlake.streaming.bursts import live_linked_changes, live_sessions
from firmlake.streaming.feeds import (
    live_change_log,
    live_company_state,
    live_daily_moves,
    live_foreign_alerts,
)
from firmlake.streaming.runner import LiveTable, process_available, read_change_stream


def build_feed_tables(
    warehouse: Warehouse, company_folder: str, partner_folder: str
) -> dict[str, LiveTable]:
    """Return the live tables for the two feed folders, keyed by name. Alerts require an existing gold table."""
    company_changes = read_change_stream(warehouse.spark, company_folder, COMPANIES)
    partner_changes = read_change_stream(warehouse.spark, partner_folder, PARTNERS)
    tables = {
        **{
            f"changes_{route}": log
            for route, log in live_change_log(warehouse, partner_changes).items()
        },
        "daily_partner_moves": live_daily_moves(warehouse, partner_changes),
        "company_state": live_company_state(warehouse, company_changes),
        "filing_sessions": live_sessions(warehouse, partner_changes),
        "linked_changes": live_linked_changes(
            warehouse, partner_changes, company_changes
        ),
    }
    if warehouse.gold.exists():
        tables["foreign_partner_alerts"] = live_foreign_alerts(
            warehouse, partner_changes, warehouse.gold.read()
        )
    return tables


def watch_feeds(
    warehouse: Warehouse,
    company_folder: str,
    partner_folder: str,
    every_seconds: int | None,
) -> None:
    """Update the live tables at a fixed interval until a query fails, or once if ``every_seconds`` is None."""
    tables = build_feed_tables(warehouse, company_folder, partner_folder).values()
    if every_seconds is None:
        process_available(*tables)
        return
    warehouse.spark.streams.resetTerminated()
    queries = [
        table.start(processingTime=f"{every_seconds} seconds") for table in tables
    ]
    try:
        warehouse.spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()
