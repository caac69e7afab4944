"""Tests for streaming tables across micro-batches, restarts and crashes."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firmlake.plans.silver import to_silver
from firmlake.registry import COMPANIES, PARTNERS
from firmlake.sources.tables import Table
from firmlake.streaming.bursts import live_linked_changes, live_sessions
from firmlake.streaming.feeds import (
    live_change_log,
    live_company_state,
    live_daily_moves,
)
from firmlake.streaming.jobs import stream_landed_files
from firmlake.streaming.layers import live_gold, live_silver
from firmlake.streaming.runner import (
    process_available,
    read_change_stream,
    read_row_stream,
)
from firmlake.streaming.watch import watch_feeds
from tests.support import (
    at,
    row_multiset,
    make_change,
    make_extract_table,
    write_landing_files,
    settings,
)


@pytest.fixture
def inbox(tmp_path):
    return write_landing_files(tmp_path / "inbox", {})


def deliver(inbox, extract, *rows):
    pq.write_table(
        make_extract_table(extract, rows),
        f"{inbox}/{len(list(Path(inbox).iterdir()))}.parquet",
    )


def read_after_catch_up(live_table):
    process_available(live_table)
    return row_multiset(live_table.read())


def test_files_are_ingested_exactly_once_across_restarts(warehouse, inbox):
    write_landing_files(
        Path(inbox), {"1.SOCIOCSV": b"1;2;A\n1;2;A\n", "1.SOCIOCSV.bak": b"9"}
    )
    first_batch = {("1.SOCIOCSV", "1", 2, "A", None, None): 2}
    assert read_after_catch_up(live_silver(warehouse, PARTNERS, inbox)) == first_batch
    write_landing_files(Path(inbox), {"0 é.SOCIOCSV": b"2"})
    second_batch = {("0 é.SOCIOCSV", "2", None, None, None, None): 1}
    assert (
        read_after_catch_up(live_silver(warehouse, PARTNERS, inbox))
        == first_batch | second_batch
    )


def test_batch_replay_after_crash_is_idempotent(spark, warehouse, inbox, monkeypatch):
    def build_live_gold():
        companies = spark.createDataFrame(
            [("1", "03"), ("2", "03")], "cnpj string, cod_porte string"
        )
        return live_gold(
            warehouse,
            companies,
            to_silver(PARTNERS, read_row_stream(spark, inbox, PARTNERS)),
        )

    original_replace_keys = Table.replace_keys

    def write_then_crash(*args):
        original_replace_keys(*args)
        raise OSError("made-up crash")

    deliver(inbox, "raw_partners", ("1", "2", "A"))
    assert set(read_after_catch_up(build_live_gold())) == {
        ("1", 1, False, False),
        ("2", 0, False, False),
    }
    deliver(inbox, "raw_partners", ("1", "2", "A"), ("1", "3", None))
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(Table, "replace_keys", write_then_crash)
        process_available(build_live_gold())
    assert read_after_catch_up(build_live_gold()) == {
        ("1", 2, True, True): 1,
        ("2", 0, False, False): 1,
    }


def test_late_change_updates_daily_totals_and_duplicate_is_ignored(
    spark, warehouse, inbox
):
    changes = read_change_stream(spark, inbox, PARTNERS)
    daily_totals = live_daily_moves(warehouse, changes)
    change_log = live_change_log(warehouse, changes)["on_time"]
    deliver(
        inbox,
        "partner_changes",
        make_change(1, "I", 0, "1", "2"),
        make_change(2, "I", 1440 * 300, "1", "2"),
    )
    process_available(daily_totals, change_log)
    deliver(
        inbox,
        "partner_changes",
        make_change(1, "I", 0, "1", "2"),
        make_change(3, "D", 5, "1", "2"),
    )
    assert (date(2025, 9, 15), 2, 1, 1, 0, 0) in read_after_catch_up(daily_totals)
    assert sorted(row[0] for row in read_after_catch_up(change_log).elements()) == [
        1,
        2,
        3,
    ]


def test_out_of_order_update_does_not_restore_deleted_company(spark, warehouse, inbox):
    state = live_company_state(warehouse, read_change_stream(spark, inbox, COMPANIES))
    deliver(inbox, "company_changes", make_change(1, "D", 10, "1"))
    process_available(state)
    deliver(inbox, "company_changes", make_change(2, "U", 5, "1", "OLD NAME"))
    assert read_after_catch_up(state) == {("1", 1, at(10), True, None, None, None): 1}


def test_late_change_merges_two_sessions(spark, warehouse, inbox):
    sessions = live_sessions(warehouse, read_change_stream(spark, inbox, PARTNERS))
    deliver(
        inbox,
        "partner_changes",
        make_change(1, "I", 0, "1"),
        make_change(2, "D", 60, "1"),
    )
    assert len(read_after_catch_up(sessions)) == 2
    deliver(inbox, "partner_changes", make_change(3, "U", 30, "1"))
    assert read_after_catch_up(sessions) == {("1", at(0), at(60), 3, 1, 1): 1}


def test_stream_join_distributes_hot_key_across_tasks(
    spark, warehouse, inbox, tmp_path
):
    company_inbox = write_landing_files(tmp_path / "companies", {})
    deliver(
        company_inbox,
        "company_changes",
        *(make_change(n, "U", n, "1") for n in range(5)),
    )
    deliver(
        inbox, "partner_changes", *(make_change(n, "I", 9, "1") for n in range(400))
    )
    feeds = read_change_stream(spark, inbox, PARTNERS), read_change_stream(
        spark, company_inbox, COMPANIES
    )
    links = live_linked_changes(warehouse, *feeds)
    assert sorted(row[:2] for row in read_after_catch_up(links).elements()) == [
        (a, b) for a in range(400) for b in range(5)
    ]
    assert (
        max(row_multiset(links.read().selectExpr("input_file_name()")).values()) < 1000
    )


def test_stream_join_limits_row_replication_and_uses_one_state_store_per_partition(
    spark, warehouse, inbox, tmp_path
):
    company_inbox = write_landing_files(tmp_path / "companies", {})
    deliver(
        company_inbox,
        "company_changes",
        *(make_change(n, "U", n, str(n)) for n in range(10)),
    )
    deliver(
        inbox, "partner_changes", *(make_change(n, "I", n, str(n)) for n in range(10))
    )
    feeds = read_change_stream(spark, inbox, PARTNERS), read_change_stream(
        spark, company_inbox, COMPANIES
    )
    query = live_linked_changes(warehouse, *feeds).start(availableNow=True)
    query.awaitTermination()
    (join_state,) = (
        state
        for state in query.lastProgress.stateOperators
        if state.operatorName == "symmetricHashJoin"
    )
    assert join_state.numRowsUpdated <= 10 * 8 + 10 * 2
    assert join_state.numStateStoreInstances == join_state.numShufflePartitions


@pytest.mark.parametrize("store", ["RocksDB", "HDFSBacked"])
def test_stream_join_has_inclusive_one_hour_bound_with_late_duplicate_and_null_rows(
    spark, warehouse, inbox, tmp_path, store
):
    company_inbox = write_landing_files(tmp_path / "companies", {})
    feeds = read_change_stream(spark, inbox, PARTNERS), read_change_stream(
        spark, company_inbox, COMPANIES
    )
    links = live_linked_changes(warehouse, *feeds)
    minutes = [
        60 * hour + microseconds / 60e6
        for hour in range(4)
        for microseconds in (-1, 0, 1)
    ]
    provider = (
        f"org.apache.spark.sql.execution.streaming.state.{store}StateStoreProvider"
    )
    with settings(spark, {"spark.sql.streaming.stateStore.providerClass": provider}):
        for ids in ([6, *range(6, 12)], range(8)):
            for feed_dir, extract, op in (
                (inbox, "partner_changes", "I"),
                (company_inbox, "company_changes", "U"),
            ):
                deliver(
                    feed_dir,
                    extract,
                    make_change(99, op, 0, None),
                    *(make_change(n, op, minutes[n], "1") for n in ids),
                )
            process_available(links)
    event_times = list(enumerate(map(at, minutes)))
    assert row_multiset(links.read()) == {
        (
            partner_change_id,
            company_change_id,
            "1",
            joined_at,
            updated_at,
            None,
            None,
        ): 1
        for partner_change_id, joined_at in event_times
        for company_change_id, updated_at in event_times
        if abs(joined_at - updated_at) <= timedelta(hours=1)
    }


def test_starting_stream_preserves_session_config(spark, warehouse, inbox):
    original_conf = spark.conf.getAll
    process_available(live_silver(warehouse, PARTNERS, inbox))
    assert spark.conf.getAll == original_conf


def test_backfill_rejects_non_empty_table(spark, odd_dir, warehouse):
    stream_landed_files(spark, odd_dir, warehouse.root)
    with pytest.raises(ValueError, match="twice"):
        stream_landed_files(spark, odd_dir, warehouse.root)


def test_watch_feeds_stops_all_streams_when_one_fails(
    spark, warehouse, inbox, tmp_path
):
    # Deliberately corrupt feed file.
    company_inbox = write_landing_files(
        tmp_path / "companies", {"0.parquet": b"not Parquet"}
    )
    with pytest.raises(StreamingQueryException, match="0.parquet"):
        watch_feeds(warehouse, company_inbox, inbox, every_seconds=1)
    assert not spark.streams.active
