"""Streaming jobs that replay extracts through a streaming query and return the resulting live table.

A replay is a full backfill, so ``warehouse_dir`` must not already contain the job's tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.plans.gold import indicators_by_key
from firmlake.plans.silver import to_silver
from firmlake.plans.warehouse import Warehouse
from firmlake.registry import COMPANIES, PARTNERS
from firmlake.sources.extracts import Extracts
from firmlake.streaming.bursts import live_linked_changes, live_sessions
from firmlake.streaming.feeds import (
    live_change_log,
    live_company_state,
    live_daily_moves,
    live_foreign_alerts,
)
from firmlake.streaming.layers import live_gold, live_silver
from firmlake.streaming.replay import Replay, run_replays
from firmlake.streaming.runner import read_change_stream, read_row_stream


def stream_landed_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each partner file to a typed table as it lands, with exactly-once semantics across restarts."""
    replay = Replay.of_text_files(Extracts(spark, data_dir).table("landed_lines"))
    silver = live_silver(Warehouse.at(spark, warehouse_dir), PARTNERS, replay.inbox)
    run_replays([replay], silver)
    return silver.read()


def stream_gold_indicators(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the gold rows of the stored companies as partner rows arrive."""
    extracts = Extracts(spark, data_dir)
    replay = Replay.of_rows(extracts.table("raw_partners"))
    partners = to_silver(PARTNERS, read_row_stream(spark, replay.inbox, PARTNERS))
    gold = live_gold(Warehouse.at(spark, warehouse_dir), extracts.companies(), partners)
    run_replays([replay], gold)
    return gold.read()


def stream_change_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log each partner change once, routing late events to a separate table. Return both logs tagged by route."""
    replay = Replay.of_rows(Extracts(spark, data_dir).feed(PARTNERS))
    logs = live_change_log(
        Warehouse.at(spark, warehouse_dir),
        read_change_stream(spark, replay.inbox, PARTNERS),
    )
    run_replays([replay], *logs.values())
    return DataFrame.union(
        *(log.read().withColumn("route", F.lit(route)) for route, log in logs.items())
    )


def stream_daily_partner_moves(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of partner additions, removals and updates, revising them as late events arrive."""
    replay = Replay.of_rows(Extracts(spark, data_dir).feed(PARTNERS))
    moves = live_daily_moves(
        Warehouse.at(spark, warehouse_dir),
        read_change_stream(spark, replay.inbox, PARTNERS),
    )
    run_replays([replay], moves)
    return moves.read()


def stream_company_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of each company, even when changes arrive out of order."""
    replay = Replay.of_rows(Extracts(spark, data_dir).feed(COMPANIES))
    state = live_company_state(
        Warehouse.at(spark, warehouse_dir),
        read_change_stream(spark, replay.inbox, COMPANIES),
    )
    run_replays([replay], state)
    return state.read()


def stream_filing_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each company's partner changes with a 30-minute inactivity gap to detect restructurings."""
    replay = Replay.of_rows(Extracts(spark, data_dir).feed(PARTNERS))
    sessions = live_sessions(
        Warehouse.at(spark, warehouse_dir),
        read_change_stream(spark, replay.inbox, PARTNERS),
    )
    run_replays([replay], sessions)
    return sessions.read()


def stream_linked_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match partner additions to updates of the same company within one hour, using a stream-stream join."""
    extracts = Extracts(spark, data_dir)
    partner_replay = Replay.of_rows(extracts.feed(PARTNERS))
    company_replay = Replay.of_rows(extracts.feed(COMPANIES))
    linked_changes = live_linked_changes(
        Warehouse.at(spark, warehouse_dir),
        read_change_stream(spark, partner_replay.inbox, PARTNERS),
        read_change_stream(spark, company_replay.inbox, COMPANIES),
    )
    run_replays([partner_replay, company_replay], linked_changes)
    return linked_changes.read()


def stream_foreign_partner_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain one alert for each registered company that gains its first foreign partner."""
    extracts = Extracts(spark, data_dir)
    replay = Replay.of_rows(extracts.feed(PARTNERS))
    alerts = live_foreign_alerts(
        Warehouse.at(spark, warehouse_dir),
        read_change_stream(spark, replay.inbox, PARTNERS),
        indicators_by_key(extracts.companies(), extracts.partners()),
    )
    run_replays([replay], alerts)
    return alerts.read()
