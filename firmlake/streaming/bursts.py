"""Event-time correlation of changes: sessionization of the partner feed and an interval join of the two feeds."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.changes.feeds import is_delete
from firmlake.functions.conversions import time_bucket
from firmlake.plans.warehouse import Warehouse
from firmlake.registry import INSERT, UPDATE
from firmlake.streaming.runner import LiveTable, append_to, upsert_into

_MICROS_PER_SECOND = 1_000_000
_SESSION_COUNT_COLUMNS = ("n_changes", "n_joined", "n_left")
# The salt is part of the join's state key, so a stream cannot resume from its checkpoint if this value changes.
_JOIN_SALT_BUCKETS = 8


def live_sessions(
    warehouse: Warehouse, partner_changes: DataFrame, gap_seconds: int = 1800
) -> LiveTable:
    """Group each company's deduplicated changes into sessions that end after more than ``gap_seconds`` of inactivity.

    Spark's session windows require a watermark and send all changes for a key to one task. Instead, the stream
    aggregates by company and time bucket of ``gap_seconds``. A bucket cannot span two sessions, so buckets are
    merged into sessions at read time, and a late change that bridges two sessions needs no retraction.
    """
    changes = partner_changes.dropna(subset="cnpj").select(
        "change_id", "cnpj", "changed_at", "change_kind"
    )
    bucket = time_bucket(F.col("changed_at"), gap_seconds).alias("slot")
    grouped = changes.dropDuplicates(["change_id"]).groupBy("cnpj", bucket)
    bucket_totals = grouped.agg(
        F.min("changed_at").alias("first_at"),
        F.max("changed_at").alias("last_at"),
        F.count("*").alias("n_changes"),
        F.count_if(F.col("change_kind") == INSERT).alias("n_joined"),
        F.count_if(is_delete()).alias("n_left"),
    )
    live_table = upsert_into(
        bucket_totals, warehouse.table("live/filing_slots"), ["cnpj", "slot"]
    )
    return replace(
        live_table,
        read=lambda: _merge_buckets_into_sessions(live_table.read(), gap_seconds),
    )


def live_linked_changes(
    warehouse: Warehouse,
    partner_changes: DataFrame,
    company_changes: DataFrame,
    tolerance_seconds: int = 3600,
) -> LiveTable:
    """Join each partner insert to every update of its company at most ``tolerance_seconds`` before or after it.

    The streams join on company and time bucket. This spreads a hot key across tasks, and compares each
    insert only with nearby updates instead of the company's full history. Inserts are also salted by change
    id and updates are replicated per salt, so even a burst within one bucket is split across several tasks.
    """
    bucket_seconds = 2 * tolerance_seconds
    updates = _distinct_changes_of_kind(company_changes, UPDATE, "cod_porte")
    updates = updates.withColumnsRenamed(
        {"change_id": "company_change_id", "changed_at": "updated_at"}
    )
    updates = updates.withColumn(
        "slot", time_bucket(F.col("updated_at"), bucket_seconds)
    )

    # An insert's match interval is one bucket long, so it overlaps its starting bucket and the next one.
    # Join state is never evicted, so explode the buckets on the side that is not already replicated per salt.
    inserts = _distinct_changes_of_kind(partner_changes, INSERT, "nome_socio")
    inserts = inserts.withColumnsRenamed(
        {"change_id": "partner_change_id", "changed_at": "joined_at"}
    )
    first_bucket = time_bucket(
        F.timestamp_seconds(F.unix_seconds("joined_at") - tolerance_seconds),
        bucket_seconds,
    )
    inserts = inserts.withColumn(
        "slot", F.explode(F.array(first_bucket, first_bucket + 1))
    )

    inserts = inserts.withColumn(
        "salt", F.pmod(F.hash("partner_change_id"), F.lit(_JOIN_SALT_BUCKETS))
    )
    updates = updates.withColumn(
        "salt", F.explode(F.lit(list(range(_JOIN_SALT_BUCKETS))))
    )
    in_range = (
        F.abs(F.unix_micros("joined_at") - F.unix_micros("updated_at"))
        <= tolerance_seconds * _MICROS_PER_SECOND
    )
    # This key type order makes Spark reject legacy state (two buckets per update) instead of joining it incorrectly.
    pairs = inserts.join(updates, ["cnpj", "salt", "slot"]).where(in_range)
    columns = (
        "partner_change_id",
        "company_change_id",
        "cnpj",
        "joined_at",
        "updated_at",
        "nome_socio",
        "cod_porte",
    )
    return append_to(pairs.select(*columns), warehouse.path("live/linked_changes"))


def _merge_buckets_into_sessions(
    bucket_totals: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge time bucket totals into sessions. The window has one row per bucket, regardless of change volume."""
    window = Window.partitionBy("cnpj").orderBy("slot")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(window)
    )
    flagged = bucket_totals.withColumn(
        "after_pause", gap_micros > gap_seconds * _MICROS_PER_SECOND
    )
    sessions = flagged.withColumn(
        "session", F.count_if("after_pause").over(window)
    ).groupBy("cnpj", "session")
    totals = (F.sum(name).alias(name) for name in _SESSION_COUNT_COLUMNS)
    return sessions.agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), *totals
    ).drop("session")


def _distinct_changes_of_kind(
    changes: DataFrame, change_kind: str, payload_column: str
) -> DataFrame:
    filtered = changes.where(F.col("change_kind") == change_kind).dropna(subset="cnpj")
    return filtered.select(
        "change_id", "cnpj", "changed_at", payload_column
    ).dropDuplicates(["change_id"])
