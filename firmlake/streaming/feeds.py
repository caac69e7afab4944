"""Live tables derived from a single change feed: change log, daily counts, current state and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.changes.feeds import (
    CHANGE_ORDER,
    LATE_HOURS,
    is_delete,
    is_late,
    get_latest_changes,
)
from firmlake.functions.conversions import utc_day
from firmlake.operators.lookup import sort_partitions_by_key, prefilter_by_keys
from firmlake.operators.skew import balanced_join
from firmlake.plans.warehouse import Warehouse
from firmlake.registry import FEED_COLUMNS, FOREIGN, INSERT, PARTNERSHIP_KEY
from firmlake.scratch import MaterializedFrame
from firmlake.streaming.runner import LiveTable, append_to, upsert_into


def live_change_log(
    warehouse: Warehouse, partner_changes: DataFrame, hours: int = LATE_HOURS
) -> dict[str, LiveTable]:
    """Route deduplicated changes to 'late' if published over ``hours`` after their event time, else to 'on_time'."""
    changes = partner_changes.select(*FEED_COLUMNS, *PARTNERSHIP_KEY)
    # Duplicates are routed to the same table, so each stream needs deduplication state only for its own ids.
    return {
        route: append_to(
            changes.where(predicate).dropDuplicates(["change_id"]),
            warehouse.path(f"live/changes_{route}"),
        )
        for route, predicate in {
            "on_time": ~is_late(hours),
            "late": is_late(hours),
        }.items()
    }


def live_daily_moves(warehouse: Warehouse, partner_changes: DataFrame) -> LiveTable:
    """Count distinct inserts, deletes and updates per UTC day and partner type. Late changes update their event day."""
    day = utc_day(F.col("changed_at")).alias("change_day")
    changes = partner_changes.select(
        "change_id", "change_kind", day, "tipo_socio"
    ).dropDuplicates(["change_id"])
    n_joined = F.count_if(F.col("change_kind") == INSERT)
    n_left = F.count_if(is_delete())
    counts = changes.groupBy("change_day", "tipo_socio").agg(
        n_joined.alias("n_joined"),
        n_left.alias("n_left"),
        (F.count("*") - n_joined - n_left).alias("n_updated"),
        (n_joined - n_left).alias("net_change"),
    )
    return upsert_into(
        counts,
        warehouse.table("live/daily_partner_moves"),
        ["change_day", "tipo_socio"],
    )


def live_company_state(warehouse: Warehouse, company_changes: DataFrame) -> LiveTable:
    """Upsert each company's latest change. Deletes are kept as tombstones so that older changes cannot undo them."""
    fields = [
        F.when(~is_delete(), F.col(name)).alias(name)
        for name in ("razao_social", "capital_social", "cod_porte")
    ]
    states = company_changes.select(
        "cnpj", "change_id", "changed_at", is_delete().alias("deleted"), *fields
    )
    latest_states = get_latest_changes(states.dropna(subset="cnpj"), ["cnpj"])
    return upsert_into(latest_states, warehouse.table("live/company_state"), ["cnpj"])


def live_foreign_alerts(
    warehouse: Warehouse, partner_changes: DataFrame, key_indicators: DataFrame
) -> LiveTable:
    """Maintain one alert per registered company that had no foreign partner and gains one.

    The alert holds the earliest such change and is updated if an earlier one arrives. Deletes do not retract alerts.
    The watch list is snapshotted on the first run, so a change that reaches gold first cannot suppress an alert.
    """
    watch_list = warehouse.table("live/watched_companies")
    if not watch_list.exists():
        keys_without_foreign_partners = (
            key_indicators.where(~F.col("flag_socio_estrangeiro"))
            .select("cnpj")
            .distinct()
        )
        watch_list.replace(
            sort_partitions_by_key(keys_without_foreign_partners, "cnpj")
        )
    watched_keys = watch_list.read()
    foreign_changes = partner_changes.where(
        (F.col("tipo_socio") == FOREIGN) & ~is_delete()
    )
    earliest = foreign_changes.groupBy("cnpj").agg(
        F.min(F.struct(*CHANGE_ORDER, "nome_socio", "pais")).alias("hit")
    )
    alerts = earliest.select(
        "cnpj", "hit.change_id", "hit.changed_at", "hit.nome_socio", "hit.pais"
    )

    # Join after aggregating, so that a hot key contributes only one row to the join.
    def filter_to_watch_list(batch: MaterializedFrame) -> DataFrame:
        return balanced_join(
            prefilter_by_keys(watched_keys, batch, "cnpj"), batch, "cnpj"
        )

    return upsert_into(
        alerts,
        warehouse.table("live/foreign_partner_alerts"),
        ["cnpj"],
        filter_to_watch_list,
    )
