"""Tests for streaming failure recovery and out-of-order events. All events are synthetic."""

import random
import time
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from cartlake.plans.bronze import BRONZE_TABLE, FILE_URI, PRODUCT_TABLE
from cartlake.plans.gold import GOLD_TABLE
from cartlake.plans.queries import json_events_load
from cartlake.plans.silver import SILVER_TABLE
from cartlake.schemas import PRODUCT_UPDATES, PRODUCTS, PURCHASE, RAW_EVENTS, VIEW
from cartlake.sources.files import source_file
from cartlake.streaming import layers, live, queries
from cartlake.streaming.sink import await_streams, read_parquet_stream
from cartlake.tables import Table
from cartlake.tables import table as table_module
from tests.builders import (
    create_df,
    parse_naive_utc,
    make_product,
    make_raw_event,
    update,
    write_lines,
)
from tests.compare import assert_rows
from tests.odd_rows import write_data_dir


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Seed a one-product catalog and provide a function that appends rows to the landing folder and returns its stream."""
    lake.table(PRODUCT_TABLE).replace(
        create_df(spark, [make_product("tv", "10")], PRODUCTS)
    )

    def write_to_landing(*rows, schema=RAW_EVENTS):
        create_df(spark, rows, schema).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "landing")
        )
        return read_parquet_stream(spark, str(tmp_path / "landing"), schema)

    return write_to_landing


@pytest.fixture
def stop_after_commit(monkeypatch):
    """Fail the stream after a table commits a micro-batch but before Spark records it in the checkpoint."""

    @contextmanager
    def inject_failure(table_name):
        def fail_on_publish(table):
            if table.name == table_name and table.version().operation != "create":
                raise InterruptedError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(Table, "publish", fail_on_publish)
            yield

    return inject_failure


def make_event_at(
    event_time, event_id=None, *, landed="10 23:00", user="ana", kind=VIEW
):
    """Build a raw event in January 2025, with event and landing times given as "DD HH:MM"."""
    return make_raw_event(
        event_id or event_time,
        f"2025-01-{event_time}",
        user=user,
        kind=kind,
        landed=f"2025-01-{landed}",
    )


def test_bronze_writes_replayed_micro_batch_once(lake, tmp_path, stop_after_commit):
    folder = write_lines(tmp_path / "a.csv", ["header", "1", "1"])
    with stop_after_commit(BRONZE_TABLE):
        await_streams(layers.start_bronze_stream(lake, folder))
    write_lines(tmp_path / "b.csv", ["header", "2"])
    await_streams(layers.start_bronze_stream(lake, folder))
    bronze_df = (
        lake.table(BRONZE_TABLE)
        .read(bookkeeping=True)
        .select("event_id", source_file(FILE_URI))
    )
    assert_rows(bronze_df, [("1", "a.csv"), ("1", "a.csv"), ("2", "b.csv")])


def test_running_stream_ingests_files_as_they_arrive(lake, tmp_path):
    def wait_for_rows(expected_count):
        deadline = time.monotonic() + 120
        while (
            lake.table(BRONZE_TABLE).version().row_count < expected_count
            and time.monotonic() < deadline
        ):
            stream.processAllAvailable()

    stream = layers.start_bronze_stream(
        lake, write_lines(tmp_path / "a.csv", ["header", "1"]), every="100 milliseconds"
    )
    try:
        wait_for_rows(1)
        # Write under a hidden name first so the stream never sees a partial file.
        write_lines(tmp_path / ".b.csv", ["header", "2"])
        (tmp_path / "b.csv").hardlink_to(tmp_path / ".b.csv")
        wait_for_rows(2)
    finally:
        stream.stop()
    assert_rows(lake.table(BRONZE_TABLE).read().select("event_id"), [("1",), ("2",)])


@pytest.mark.parametrize("last_written", [SILVER_TABLE, GOLD_TABLE])
def test_failure_before_or_after_gold_write_recovers_exactly_once(
    lake, deliver, stop_after_commit, last_written
):
    with stop_after_commit(last_written):
        await_streams(
            layers.start_silver_and_gold_stream(
                lake, deliver(make_raw_event("a"), make_raw_event("b", None))
            )
        )
    later_events = [
        make_raw_event(event_id, None, landed="2026-01-01") for event_id in "bc"
    ]
    await_streams(layers.start_silver_and_gold_stream(lake, deliver(*later_events)))
    assert_rows(
        lake.table(SILVER_TABLE).read().select("event_id"), [("a",), ("b",), ("c",)]
    )
    assert_rows(lake.table(GOLD_TABLE).read().select("price"), [(10,)] * 3)


def test_replayed_update_batch_inserts_null_id_once(lake, deliver, stop_after_commit):
    first_batch = update(2, 1, "2025-02-01", make_product("tv", "20")), update(
        3, 1, None, make_product(None, "1")
    )
    with stop_after_commit(PRODUCT_TABLE):
        await_streams(
            layers.start_product_merge(
                lake, deliver(*first_batch, schema=PRODUCT_UPDATES)
            )
        )
    stale_update = update(4, 2, "2025-01-01", make_product("tv", "15"))
    await_streams(
        layers.start_product_merge(lake, deliver(stale_update, schema=PRODUCT_UPDATES))
    )
    assert lake.table(PRODUCT_TABLE).version_count() == 3
    assert_rows(
        lake.table(PRODUCT_TABLE).read(),
        [make_product("tv", "20"), make_product(None, "1")],
    )


def test_funnel_deduplicates_across_restart_and_quarantines_late_and_future_events(
    lake, deliver, stop_after_commit
):
    with stop_after_commit(live.HOURLY_FUNNEL_TABLE):
        await_streams(
            live.start_hourly_funnel(
                lake,
                deliver(
                    make_event_at("10 12:10", kind=PURCHASE),
                    make_event_at("11 12:00", landed="11 12:00"),
                ),
            )
        )
    raw_df = deliver(
        make_event_at("10 12:10", kind=PURCHASE, landed="11 12:00"),
        make_event_at("10 12:00", landed="11 12:00"),
        make_event_at("10 11:59", "too late", landed="11 12:00"),
        make_event_at("11 12:01", "too early", landed="11 12:00"),
    )
    await_streams(
        live.start_hourly_funnel(lake, raw_df), live.start_untimely_events(lake, raw_df)
    )
    assert_rows(
        lake.table(live.HOURLY_FUNNEL_TABLE).read(),
        [
            (parse_naive_utc("2025-01-10 12"), "Casa", 2, 1, 0, 1, 10),
            (parse_naive_utc("2025-01-11 12"), "Casa", 1, 1, 0, 0, 0),
        ],
    )
    assert_rows(
        lake.table(live.UNTIMELY_TABLE).read().select("event_id"),
        [("too late",), ("too early",)],
    )


def test_late_event_merges_two_sessions_and_old_sessions_are_finalized(
    lake, deliver, stop_after_commit
):
    table = lake.table(live.SESSIONS_TABLE)
    with stop_after_commit(table.name):
        await_streams(
            live.start_sessions(
                lake,
                deliver(
                    make_event_at("10 10:00"), make_event_at("10 11:00", kind=PURCHASE)
                ),
            )
        )
    assert table.read().count() == 2
    await_streams(
        live.start_sessions(
            lake,
            deliver(
                make_event_at("10 10:00"),
                make_event_at("10 10:30"),
                make_event_at("20 10:00", landed="20 10:00"),
            ),
        )
    )
    finalized_part = table.version().parts[0]
    await_streams(
        live.start_sessions(lake, deliver(make_event_at("20 10:20", landed="21 10:00")))
    )

    open_session = (
        "ana",
        parse_naive_utc("2025-01-20 10:00"),
        parse_naive_utc("2025-01-20 10:20"),
        2,
        0,
    )
    assert_rows(
        table.read(),
        [
            (
                "ana",
                parse_naive_utc("2025-01-10 10:00"),
                parse_naive_utc("2025-01-10 11:00"),
                3,
                1,
            ),
            open_session,
        ],
    )
    assert finalized_part in table.version().parts


def test_running_stream_counts_files_far_out_of_landing_order(lake, deliver):
    raw_df = deliver(
        make_event_at("20 23:50", landed="21 00:00"),
        make_event_at("21 00:40", landed="21 01:00"),
    )
    streams = [
        start_stream(lake, raw_df, every="100 milliseconds")
        for start_stream in (live.start_sessions, live.start_hourly_funnel)
    ]
    try:
        for event in (
            None,
            make_event_at("28 10:00", landed="28 10:00"),
            make_event_at("10 10:00"),
            make_event_at("21 00:15", landed="21 01:00"),
        ):
            deliver(*filter(None, [event]))
            for stream in streams:
                stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()
    sessions_df = (
        lake.table(live.SESSIONS_TABLE).read().select("session_start", "event_count")
    )
    event_counts_by_start = {"10 10:00": 1, "20 23:50": 3, "28 10:00": 1}
    assert_rows(
        sessions_df,
        [
            (parse_naive_utc(f"2025-01-{start}"), count)
            for start, count in event_counts_by_start.items()
        ],
    )
    assert_rows(
        lake.table(live.HOURLY_FUNNEL_TABLE).read().select("event_count"),
        [(1,), (1,), (2,), (1,)],
    )


def test_stream_compacts_small_parts_incrementally(lake, deliver, monkeypatch):
    monkeypatch.setattr(table_module, "MERGE_FAN_IN", 2)
    for event_id in "abcd":
        await_streams(
            layers.start_silver_and_gold_stream(
                lake, deliver(make_raw_event(event_id), make_raw_event("a"))
            )
        )
    # Gold's first part has a partition key and its appended parts don't, so they start in different compaction tiers.
    for table_name, expected_row_counts in (
        (SILVER_TABLE, [4]),
        (GOLD_TABLE, [1, 2, 1]),
    ):
        assert [
            part.row_count for part in lake.table(table_name).version().parts
        ] == expected_row_counts
        assert lake.table(table_name).read().count() == 4


def test_load_monitor_aggregates_regardless_of_arrival_order(
    lake, deliver, stop_after_commit
):
    raw_df = deliver(
        make_raw_event("a", landed="2025-03-01"), make_raw_event("b", None, text="?")
    )
    with stop_after_commit(live.HEALTH_TABLE):
        await_streams(live.start_load_monitor(lake, raw_df))
    await_streams(
        live.start_load_monitor(
            lake, deliver(make_raw_event("c", text='{"product_id": "radio"}'))
        )
    )
    assert_rows(
        lake.table(live.HEALTH_TABLE).read(),
        [
            (parse_naive_utc("2025-03-01"), 1, 0, 0, 0),
            (parse_naive_utc("2025-01-10 23"), 2, 1, 1, 1),
        ],
    )
