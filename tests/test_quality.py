"""Tests for the data that strict loads persist, beyond the reports they return. The invalid rows are synthetic."""

from decimal import Decimal

from cartlake.plans.bronze import PRODUCT_TABLE
from cartlake.plans.gold import build_gold
from cartlake.plans.silver import SILVER_TABLE, build_silver
from cartlake.quality import files, gates, reconcile, repairs
from cartlake.schemas import FILE_LINES, PRODUCTS, RAW_EVENTS
from cartlake.sources.feeds import CATALOG_CSV
from tests.builders import (
    create_df,
    number_lines,
    payload,
    make_product,
    make_raw_event,
)
from tests.compare import assert_rows


def test_audit_does_not_count_invalid_header_as_malformed_line(spark):
    lines = number_lines(
        "a", ["\t", "id,name", "1,2,3", '1,"2,2",3,4', "1,2,3,4,5", CATALOG_CSV.header]
    )
    lines += number_lines("b", [CATALOG_CSV.header]) + number_lines("c", [""])
    assert_rows(
        files.audit_files(create_df(spark, lines, FILE_LINES), CATALOG_CSV).drop(
            "feed"
        ),
        [
            ("a", 6, 1, False, 4, 1, 1),
            ("b", 1, 0, True, 0, 0, 0),
            ("c", 1, 1, False, 0, 0, 0),
        ],
    )


def test_strict_catalog_load_stores_typed_rows_with_unique_ids(spark, lake):
    first_file_lines = [
        "header",
        'a,"40"" wide, black",,1.5',
        "twin,x,c,1",
        "b,x,c,2",
        "b,x,c,1.234",
        " ,x,c,1",
    ]
    lines = number_lines("1.csv", first_file_lines) + number_lines(
        "2.csv", ["", "header", '"twin",x,c,1', "c,x"]
    )
    rejects_table = files.load_catalog_strictly(
        lake, create_df(spark, lines, FILE_LINES)
    )
    assert_rows(
        rejects_table.read().select("line_text", "reason"),
        [
            ("twin,x,c,1", "repeated_id"),
            ('"twin",x,c,1', "repeated_id"),
            ("b,x,c,1.234", "bad_price"),
            (" ,x,c,1", "missing_id"),
            ("c,x", "field_count"),
        ],
    )
    products_df = lake.table(PRODUCT_TABLE).read()
    assert products_df.schema == PRODUCTS
    assert_rows(
        products_df,
        [
            ("a", '40" wide, black', None, Decimal("1.50")),
            ("b", "x", "c", Decimal("2.00")),
        ],
    )


def test_every_raw_row_is_either_quarantined_or_in_silver(spark, lake):
    valid_rows = [
        make_raw_event("a"),
        make_raw_event("a"),
        make_raw_event("b", text="{}"),
    ]
    invalid_rows = [
        make_raw_event(" ", None),
        make_raw_event("c", user=""),
        make_raw_event("d", kind=None),
        make_raw_event("e", "?", text=None),
    ]
    invalid_rows += [make_raw_event("f", text="[]")] * 2
    quarantine_table = gates.load_with_quarantine(
        lake, create_df(spark, valid_rows + invalid_rows, RAW_EVENTS)
    )
    reasons = [
        "missing_event_id",
        "missing_user_id",
        "missing_event_type",
        "bad_time",
        "bad_payload",
        "bad_payload",
    ]
    assert_rows(
        quarantine_table.read().select("reason"), [(reason,) for reason in reasons]
    )
    assert_rows(
        quarantine_table.read().drop("reason"),
        create_df(spark, invalid_rows, RAW_EVENTS),
    )
    assert_rows(
        lake.table(SILVER_TABLE).read(),
        build_silver(create_df(spark, valid_rows, RAW_EVENTS)),
    )


def test_rejected_batch_writes_no_rows_to_silver(spark, lake):
    rejected_rows = [
        make_raw_event("lost", landed="2025-01-01"),
        make_raw_event("resent", landed="2025-01-01"),
    ]
    rejected_rows += [make_raw_event("bad", "31/12/2024", landed="2025-01-01 23:59:59")]
    accepted_rows = [
        make_raw_event("resent", landed="2025-01-02"),
        make_raw_event("untimed", None, landed="2025-01-02"),
    ]
    accepted_rows += [make_raw_event("resent", landed="2025-01-03")]
    report_df = gates.load_valid_deliveries(
        lake, create_df(spark, rejected_rows + accepted_rows, RAW_EVENTS)
    )
    assert_rows(
        report_df.select("raw_rows", "status", "offending_time", "silver_rows_added"),
        [
            (3, "refused", "31/12/2024", 0),
            (2, "loaded", None, 2),
            (1, "loaded", None, 0),
        ],
    )
    assert_rows(
        lake.table(SILVER_TABLE).read(),
        build_silver(create_df(spark, accepted_rows, RAW_EVENTS)),
    )


def test_reconciliation_reports_actual_gold_row_count(spark):
    raw_df = create_df(spark, [make_raw_event("a"), make_raw_event("b")], RAW_EVENTS)
    catalog_df = create_df(spark, [make_product("tv", "1")], PRODUCTS)
    silver_df = build_silver(raw_df)
    report = reconcile.reconcile_load(
        raw_df, silver_df, catalog_df, build_gold(silver_df, catalog_df).limit(1)
    ).first()
    assert (report.silver_rows, report.unknown_product_rows, report.gold_rows) == (
        2,
        0,
        1,
    )


def test_repaired_rows_match_well_formed_rows_in_silver(spark):
    payload_text = payload(product_id="tv", device="")
    repairable_rows = [
        make_raw_event("a", "10/01/2025 12:00", text=payload_text),
        make_raw_event("b", "1736510400000", text=f"\t{payload_text}\t"),
        make_raw_event("c", text='{"product_id": "tv", "device": ""}'),
    ]
    unrepairable_rows = [
        make_raw_event("d", "30/02/2025 12:00"),
        make_raw_event("e", text=payload_text[:-5]),
    ]
    repaired_df = repairs.repair_rows(
        gates.get_invalid_rows(
            create_df(spark, repairable_rows + unrepairable_rows, RAW_EVENTS)
        )
    )
    well_formed_df = create_df(
        spark,
        [make_raw_event(event_id, text=payload_text) for event_id in "abc"],
        RAW_EVENTS,
    )
    assert_rows(
        build_silver(repaired_df.filter("reason IS NULL")), build_silver(well_formed_df)
    )
    assert_rows(
        repaired_df.filter("reason = first_reason").select(RAW_EVENTS.names),
        create_df(spark, unrepairable_rows, RAW_EVENTS),
    )


def test_duplicate_id_filter_returns_each_row_once_for_hot_and_regular_keys(spark):
    duplicate_rows = [("hot",)] * 5 + [("twice",)] * 2
    events_df = create_df(
        spark, [*duplicate_rows, ("single",), (None,), (None,)], "event_id string"
    )
    assert_rows(reconcile.filter_duplicate_ids(events_df), duplicate_rows)
