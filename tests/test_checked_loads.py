"""Tests for validated loads with custom payload keys. Events are synthetic, and some are intentionally malformed."""

import pytest

from cartlake.plans.bronze import PRODUCT_TABLE
from cartlake.plans.gold import GOLD_TABLE
from cartlake.plans.incremental import catch_up_silver
from cartlake.plans.silver import SILVER_TABLE
from cartlake.quality import checked_loads
from cartlake.quality.checked_loads import catch_up_with_validation, store_field_quality
from cartlake.quality.gates import QUARANTINE_TABLE
from cartlake.schemas import PAYLOAD, PORTUGUESE_PAYLOAD, PRODUCTS, RAW_EVENTS
from cartlake.streaming.layers import start_validated_stream
from cartlake.streaming.sink import await_streams, read_parquet_stream
from cartlake.tables import SchemaMismatchError
from tests.builders import create_df, payload, make_product, make_raw_event
from tests.compare import assert_rows

MALFORMED_EVENT = make_raw_event("broken", text="{")
FEBRUARY_START = "2025-02-01 00:00:00"


def make_event_with_age(age, **overrides):
    return make_raw_event(
        str(age), text=payload(id_produto="tv", idade=age), **overrides
    )


@pytest.fixture
def onboarded(spark, lake):
    lake.table(PRODUCT_TABLE).replace(
        create_df(spark, [make_product("tv", "10")], PRODUCTS)
    )
    catch_up_with_validation(
        lake,
        create_df(spark, [make_event_with_age(1), MALFORMED_EVENT], RAW_EVENTS),
        PORTUGUESE_PAYLOAD,
    )
    return lake


def assert_loaded(lake, expected_ages, expected_reasons):
    assert_rows(
        lake.table(GOLD_TABLE).read().select("age"), [(age,) for age in expected_ages]
    )
    assert_rows(
        lake.table(QUARANTINE_TABLE).read().select("reason"),
        [(reason,) for reason in expected_reasons],
    )


def test_stream_and_quality_report_reuse_payload_keys_from_initial_load(
    spark, onboarded, tmp_path
):
    raw_df = create_df(
        spark,
        [
            make_event_with_age(1),
            make_event_with_age(2),
            make_event_with_age(3, user=" "),
        ],
        RAW_EVENTS,
    )
    raw_dir = str(tmp_path / "raw")
    for _ in range(2):
        raw_df.write.mode("append").parquet(raw_dir)
        await_streams(
            start_validated_stream(
                onboarded, read_parquet_stream(spark, raw_dir, RAW_EVENTS)
            )
        )
    assert_loaded(
        onboarded, [1, 2], ["bad_payload", "missing_user_id", "missing_user_id"]
    )
    report_df = (
        store_field_quality(onboarded, raw_df).read().filter("field_name = 'age'")
    )
    assert_rows(report_df.select("json_key", "valid_rows"), [("idade", 3)])


def test_load_with_mismatched_payload_keys_fails_before_writing(spark, onboarded):
    raw_df = create_df(
        spark,
        [
            make_event_with_age(2, landed=FEBRUARY_START),
            make_event_with_age(3, user=None, landed=FEBRUARY_START),
        ],
        RAW_EVENTS,
    )
    loaders = [
        lambda: catch_up_with_validation(onboarded, raw_df, PAYLOAD),
        lambda: catch_up_silver(onboarded.table(SILVER_TABLE), raw_df, PAYLOAD),
        lambda: start_validated_stream(onboarded, raw_df, payload_schema=PAYLOAD),
    ]
    for load in loaders:
        with pytest.raises(SchemaMismatchError, match="payload keys"):
            load()
    assert {table.version_count() for table in onboarded.tables()} == {1}


def test_reprocessing_month_quarantines_only_new_arrivals(spark, onboarded):
    for _ in range(2):
        catch_up_with_validation(
            onboarded,
            create_df(
                spark,
                [
                    make_event_with_age(1),
                    make_event_with_age(2),
                    MALFORMED_EVENT,
                    MALFORMED_EVENT,
                ],
                RAW_EVENTS,
            ),
        )
        assert_loaded(onboarded, [1, 2], ["bad_payload"] * 2)


def test_retry_after_failure_between_quarantine_and_silver_writes_no_duplicates(
    spark, onboarded, monkeypatch
):
    rows = [
        make_event_with_age(1),
        MALFORMED_EVENT,
        make_event_with_age(2, landed=FEBRUARY_START),
        make_event_with_age(3, time="soon", landed=FEBRUARY_START),
    ]
    original_add_delivery = checked_loads.add_delivery

    def fail_on_february_delivery(silver, delivery, marks, schema):
        if marks == {"delivery": "2025-02-01"}:
            raise InterruptedError
        return original_add_delivery(silver, delivery, marks, schema)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(checked_loads, "add_delivery", fail_on_february_delivery)
        catch_up_with_validation(onboarded, create_df(spark, rows, RAW_EVENTS))
    catch_up_with_validation(onboarded, create_df(spark, rows, RAW_EVENTS))
    assert_loaded(onboarded, [1, 2], ["bad_payload", "bad_time"])


def test_validated_delivery_is_parsed_once_and_deduplicated(
    spark, onboarded, written_plans
):
    rows = [
        make_event_with_age(1),
        make_event_with_age(2),
        make_event_with_age(2, landed="2025-01-11 00:00:00"),
        MALFORMED_EVENT,
    ]
    assert (
        checked_loads.load_validated_delivery(
            onboarded, create_df(spark, rows, RAW_EVENTS)
        )
        == 1
    )
    assert sum("from_json" in plan for plan in written_plans) == 1
