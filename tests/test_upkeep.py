"""Tests for layer maintenance: incremental loads, compaction, withdrawals and delistings. All events are synthetic."""

from datetime import date

import pytest

from cartlake.catalog.updates import delist_products
from cartlake.plans import queries
from cartlake.plans.bronze import BRONZE_TABLE, PRODUCT_TABLE, append_raw_events
from cartlake.plans.gold import GOLD_TABLE, update_gold
from cartlake.plans.incremental import catch_up_silver
from cartlake.plans.refresh import (
    catch_up_layers,
    propagate_bronze_appends,
    refresh_layers,
)
from cartlake.plans.silver import FIRST_LANDED_AT, SILVER_TABLE
from cartlake.plans.withdrawal import withdraw_deliveries, withdraw_files
from cartlake.schemas import PRODUCTS, RAW_EVENTS
from cartlake.sources.feeds import CATALOG_CSV, EVENT_CSV
from cartlake.streaming.layers import start_layers_from_files
from cartlake.streaming.sink import await_streams
from cartlake.tables import Table
from tests.builders import (
    create_df,
    parse_naive_utc,
    payload,
    make_product,
    make_raw_event,
    write_lines,
)
from tests.compare import assert_rows

LAYER_TABLES = BRONZE_TABLE, SILVER_TABLE, GOLD_TABLE
BAD_DAY = date(2025, 1, 11)


def get_version_counts(lake):
    return [lake.table(name).version_count() for name in LAYER_TABLES]


def get_row_counts(lake, version=None):
    return [lake.table(name).read(version).count() for name in LAYER_TABLES]


@pytest.fixture
def land(tmp_path):
    def write_event_file(file_name, *event_ids):
        lines = [
            f"{event_id};ana;view;2025-01-10;{payload(product_id='tv')}"
            for event_id in event_ids
        ]
        return write_lines(tmp_path / "events" / file_name, [EVENT_CSV.header, *lines])

    return write_event_file


@pytest.fixture
def refreshed(lake, land, tmp_path):
    catalog_folder = write_lines(
        tmp_path / "catalog" / "1.csv", [CATALOG_CSV.header, "tv,Televisão,Casa,10"]
    )
    refresh_layers(lake, land("1.csv", "a", "b"), catalog_folder)
    return lake


@pytest.fixture
def delivered(spark, lake):
    rows = [
        make_raw_event("other event day", "2025-01-05 12:00:00"),
        make_raw_event("copied later"),
        make_raw_event("copied later", landed="2025-01-11 00:00:00"),
        make_raw_event("copied earlier", landed="2025-01-11 08:00:00"),
        make_raw_event(
            "copied earlier", "2025-01-10T12:00:00Z", landed="2025-01-12 00:00:00"
        ),
        *[make_raw_event("sound", landed="2025-01-11 23:59:59")] * 2,
        make_raw_event(None, "yesterday", user=None, landed="2025-01-11 09:00:00"),
    ]
    lake.table(PRODUCT_TABLE).replace(
        create_df(spark, [make_product("tv", "10")] * 2, PRODUCTS)
    )
    append_raw_events(lake, create_df(spark, rows, RAW_EVENTS))
    propagate_bronze_appends(lake)
    return lake


def test_batch_and_streaming_ingest_each_file_once_and_rerun_is_noop(refreshed, land):
    catch_up_layers(refreshed, land("2.csv", "b", "c"))
    land("1.csv", "never read")
    folder = land("3.csv", "a", "d")
    await_streams(start_layers_from_files(refreshed, folder))
    assert get_row_counts(refreshed) == [6, 4, 4]
    version_counts_before = get_version_counts(refreshed)
    catch_up_layers(refreshed, folder)
    await_streams(start_layers_from_files(refreshed, folder))
    assert get_version_counts(refreshed) == version_counts_before


def test_withdrawal_keeps_records_present_in_other_deliveries(delivered):
    withdraw_deliveries(delivered, [BAD_DAY])
    expected = [
        ("other event day", parse_naive_utc("2025-01-10 23:00:00")),
        ("copied later", parse_naive_utc("2025-01-10 23:00:00")),
        ("copied earlier", parse_naive_utc("2025-01-12 00:00:00")),
    ]
    assert_rows(
        delivered.table(SILVER_TABLE)
        .read(bookkeeping=True)
        .select("event_id", FIRST_LANDED_AT),
        expected,
    )
    assert get_version_counts(delivered) == [2, 2, 2]
    assert (get_row_counts(delivered, 0), get_row_counts(delivered)) == (
        [8, 5, 10],
        [3, 3, 6],
    )
    withdraw_deliveries(delivered, [BAD_DAY])
    propagate_bronze_appends(delivered)
    assert get_row_counts(delivered) == [3, 3, 6]


def test_withdrawal_does_not_rewrite_unaffected_partitions(delivered):
    withdraw_deliveries(delivered, [BAD_DAY])
    bronze = delivered.table(BRONZE_TABLE)
    silver = delivered.table(SILVER_TABLE)
    assert all(part in bronze.version(0).parts for part in bronze.version().parts)
    assert [
        part.row_count
        for part in silver.version().parts
        if part in silver.version(0).parts
    ] == [1]


def test_withdrawal_does_not_shuffle_records_whose_first_occurrence_is_retained(
    delivered, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    withdraw_deliveries(delivered, [BAD_DAY])
    (plan,) = [plan for plan in written_plans if "LeftOuter" in plan]
    plan_before_join = plan.partition("LeftOuter")[0]
    assert "FileScan" in plan_before_join and "Exchange" not in plan_before_join
    assert get_row_counts(delivered) == [3, 3, 6]


@pytest.mark.parametrize("stopping", LAYER_TABLES)
def test_interrupted_withdrawal_completes_on_retry(delivered, monkeypatch, stopping):
    original_commit = Table._commit

    def fail_or_commit(table, *args):
        if table.name == stopping:
            raise InterruptedError
        return original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", fail_or_commit)
        withdraw_deliveries(delivered, [BAD_DAY])
    withdraw_deliveries(delivered, [BAD_DAY])
    assert get_row_counts(delivered) == [3, 3, 6]


def test_withdrawn_file_is_not_reloaded(refreshed, land):
    folder = land("2.csv", "b", "c")
    catch_up_layers(refreshed, folder)
    withdraw_files(refreshed, ["1.csv"])
    catch_up_layers(refreshed, folder)
    assert_rows(
        refreshed.table(SILVER_TABLE).read().select("event_id"), [("b",), ("c",)]
    )
    assert get_row_counts(refreshed) == [2, 2, 2]


def test_delisting_matches_ids_exactly_and_leaves_silver_unchanged(spark, delivered):
    products = delivered.table(PRODUCT_TABLE)
    retained_rows = [
        make_product("radio", "5"),
        make_product("radio", "5"),
        make_product(None, "1"),
    ]
    products.append(create_df(spark, retained_rows, PRODUCTS))
    export_df = create_df(
        spark,
        [
            make_product("TV", "1"),
            make_product("tv ", "1"),
            *[make_product("radio", "9")] * 2,
        ],
        PRODUCTS,
    )
    for _ in range(2):
        assert delist_products(products, export_df).operation == "delete"
        assert_rows(products.read(), retained_rows)
        assert update_gold(delivered).read().count() == 0
    assert delivered.table(SILVER_TABLE).version_count() == 1
    assert get_row_counts(delivered, 0) == [8, 5, 10]


def test_silver_compaction_keeps_gold_current_and_later_weeks_load_incrementally(
    spark, lake
):
    rows = [
        make_raw_event("a", landed="2025-01-12 23:59:59"),
        make_raw_event("b", landed="2025-01-13 00:00:00"),
    ]
    silver = lake.table(SILVER_TABLE)
    lake.table(PRODUCT_TABLE).replace(
        create_df(spark, [make_product("tv", "10")], PRODUCTS)
    )
    assert catch_up_silver(
        silver, create_df(spark, rows, RAW_EVENTS), period="week"
    ) == ["2025-01-06", "2025-01-13"]
    update_gold(lake)
    silver.compact()
    assert (
        silver.file_count(1),
        silver.file_count(2),
        update_gold(lake).version_count(),
    ) == (2, 1, 1)
    later_rows = [
        make_raw_event(event_id, landed="2025-01-20 00:00:00") for event_id in "ac"
    ]
    catch_up_silver(
        silver, create_df(spark, rows + later_rows, RAW_EVENTS), period="week"
    )
    assert (
        update_gold(lake).version().operation,
        update_gold(lake).read().count(),
    ) == ("append", 3)
