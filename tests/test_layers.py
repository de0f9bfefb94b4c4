"""Tests for layer builds and recovery from interrupted runs, using synthetic events (some deliberately malformed)."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cartlake.plans import bronze, incremental, queries
from cartlake.plans.bronze import BRONZE_TABLE, PRODUCT_TABLE
from cartlake.plans.gold import GOLD_TABLE, build_gold, update_gold
from cartlake.plans.refresh import refresh_layers
from cartlake.plans.silver import SILVER_TABLE, build_silver
from cartlake.schemas import (
    INT,
    PORTUGUESE_PAYLOAD,
    PRODUCTS,
    RAW_EVENTS,
    TEXT,
    make_schema,
)
from cartlake.sources.feeds import CATALOG_CSV, EVENT_CSV
from cartlake.tables import Table
from tests.builders import (
    create_df,
    parse_naive_utc,
    payload,
    make_product,
    make_raw_event,
    write_lines,
)
from tests.compare import assert_rows, collect_rows


def make_event_line(event_id, event_time="2025-01-10 12:00:00", item="tv"):
    return f"{event_id};ana;view;{event_time};{payload(product_id=item)}"


@pytest.fixture
def landed(tmp_path):
    events = [
        EVENT_CSV.header,
        make_event_line(1),
        make_event_line(1),
        make_event_line(2, "10/01/2025"),
        make_event_line(3, item="?"),
    ]
    return (
        write_lines(tmp_path / "events" / "1.csv", events),
        write_lines(
            tmp_path / "catalog" / "1.csv",
            [CATALOG_CSV.header, "tv,Televisão,Eletrônicos,999.9"],
        ),
    )


def test_silver_deduplicates_after_cleaning_and_before_parsing(spark):
    rows = [
        make_raw_event("copied"),
        make_raw_event(
            "copied", "2025-01-10T09:00:00-03:00", text='  {"product_id": "tv"}'
        ),
        make_raw_event("reordered", text=payload(product_id="tv", age=1)),
        make_raw_event("reordered", text=payload(age=1, product_id="tv")),
        make_raw_event(None, None, text=None),
        make_raw_event(None, "no time", text=None),
    ]
    noon = parse_naive_utc("2025-01-10 12:00:00")
    assert_rows(
        build_silver(create_df(spark, rows * 3, RAW_EVENTS)).select(
            "event_id", "event_time", "product_id", "age"
        ),
        [
            ("copied", noon, "tv", None),
            *[("reordered", noon, "tv", 1)] * 2,
            (None, None, None, None),
        ],
    )


def test_silver_accepts_custom_payload_schema(spark):
    raw_df = create_df(
        spark, [make_raw_event("1", text=payload(item="tv", anos=30))], RAW_EVENTS
    )
    assert collect_rows(build_silver(raw_df, make_schema(item=TEXT, anos=INT)))[0][
        4:
    ] == ("tv", 30)


def test_gold_drops_unmatched_products_and_fans_out_on_duplicate_keys(spark):
    product_ids = ["tv", "tv", "TV", None, "twice"]
    raw_df = create_df(
        spark,
        [
            make_raw_event(str(i), text=payload(product_id=product_id))
            for i, product_id in enumerate(product_ids)
        ],
        RAW_EVENTS,
    )
    catalog_df = create_df(
        spark,
        [
            make_product("tv", "1"),
            *[make_product("twice", "2")] * 2,
            make_product(None, "3"),
        ],
        PRODUCTS,
    )
    assert_rows(
        build_gold(build_silver(raw_df), catalog_df).select("price"),
        [(1,), (1,), (2,), (2,)],
    )


def test_second_refresh_replaces_all_tables_with_same_rows(spark, named_lake, landed):
    for version in (0, 1):
        report = refresh_layers(named_lake, *landed)
        assert [(table.version_no, table.row_count) for table in report] == [
            (version, n) for n in (4, 1, 3, 2)
        ]
    gold_df = spark.sql(
        f"SELECT category, price FROM {named_lake.table(GOLD_TABLE).sql_name}"
    )
    assert_rows(gold_df, [("Eletrônicos", Decimal("999.90"))] * 2)


def test_payloads_with_portuguese_keys_reach_gold(lake, landed, tmp_path):
    payload_text = payload(
        id_produto="tv", idade=30, renda_mensal_estimada_k=4.5, device="ignored"
    )
    write_lines(
        tmp_path / "events" / "2.csv",
        ["id;usuario;tipo;momento;dados", f"9;ana;view;2025-01-10;{payload_text}"],
    )
    refresh_layers(lake, *landed, payload_schema=PORTUGUESE_PAYLOAD)
    gold_df = (
        lake.table(GOLD_TABLE)
        .read()
        .select("age", "monthly_income_k", "device", "category")
    )
    assert_rows(gold_df, [(30, Decimal("4.50"), None, "Eletrônicos")])


def test_refresh_resumes_from_failed_silver_step(lake, landed):
    with pytest.raises(Exception, match="unreadable event time"):
        refresh_layers(lake, *landed, on_error="raise")
    assert [table.name for table in lake.tables()] == [BRONZE_TABLE, PRODUCT_TABLE]
    report = refresh_layers(lake, *landed)
    assert [(table.version_no, table.reused) for table in report] == [
        (0, True),
        (0, True),
        (0, False),
        (0, False),
    ]


def test_resumed_refresh_reloads_corrected_files(lake, landed, tmp_path):
    with pytest.raises(Exception, match="unreadable event time"):
        refresh_layers(lake, *landed, on_error="raise")
    write_lines(tmp_path / "events" / "1.csv", [EVENT_CSV.header, make_event_line(1)])
    report = refresh_layers(lake, *landed, on_error="raise")
    assert [(table.row_count, table.reused) for table in report] == [
        (1, False),
        (1, True),
        (1, False),
        (1, False),
    ]


def test_refresh_tolerates_lines_with_very_many_fields(lake, landed, tmp_path):
    write_lines(
        tmp_path / "events" / "2.csv",
        [EVENT_CSV.header, make_event_line(9, item="radio") + ";" * 1_200_000],
    )
    write_lines(
        tmp_path / "catalog" / "2.csv",
        [CATALOG_CSV.header, "radio,x,y,5" + "," * 21_000],
    )
    assert [table.row_count for table in refresh_layers(lake, *landed)] == [5, 2, 4, 3]


def test_correction_with_unchanged_file_size_reaches_gold(lake, landed, tmp_path):
    with pytest.raises(Exception, match="unreadable event time"):
        refresh_layers(lake, *landed, on_error="raise")
    for feed, original, corrected in (
        ("events", b"10/01/2025", b"2025-01-10"),
        ("catalog", b"999.9", b"199.9"),
    ):
        (tmp_path / feed / "1.csv").write_bytes(
            (tmp_path / feed / "1.csv").read_bytes().replace(original, corrected)
        )
    refresh_layers(lake, *landed, on_error="raise")
    assert_rows(
        lake.table(GOLD_TABLE).read().select("price"), [(Decimal("199.90"),)] * 2
    )


def test_layer_catalog_lists_declared_types(spark, odd_dir):
    columns_df = queries.layer_catalog(spark, odd_dir)
    expected_tables = [
        ("bronze", "bronze_events", 5),
        ("bronze", "product_dimension", 4),
    ]
    expected_tables += [("silver", "silver_events", 17), ("gold", "gold_events", 16)]
    assert_rows(
        columns_df.groupBy("layer", "table_name").agg(F.max("column_no")),
        expected_tables,
    )
    assert_rows(
        columns_df.groupBy("data_type").count(),
        [("string", 25), ("int", 12), ("timestamp", 1), ("decimal(18,2)", 4)],
    )


@pytest.mark.parametrize(
    ("load", "record", "broken"),
    [
        (bronze.load_app_events, '{"event_id": "1"}', '{"event_id": "2", "pay'),
        (bronze.load_tracker_events, "- a b c 1", "a b"),
    ],
)
def test_malformed_lines_are_quarantined(lake, tmp_path, load, record, broken):
    table = load(
        lake, write_lines(tmp_path / "feed.txt", [record, "", broken, "  ", record])
    )
    assert table.version().row_count == table.read().count() == 2
    assert_rows(lake.table(f"{table.name}_quarantine").read(), [("feed.txt", broken)])


def test_files_are_appended_exactly_once_after_interrupted_run(
    lake, tmp_path, monkeypatch
):
    landing_dir = write_lines(
        tmp_path / "a[1].csv",
        [EVENT_CSV.header, make_event_line(1), make_event_line(1)],
    )
    original_append = Table.append
    monkeypatch.setattr(bronze, "FILES_PER_SCAN", 1)

    def fail_on_bronze_append(table, rows, **options):
        if table.name == BRONZE_TABLE:
            raise InterruptedError
        return original_append(table, rows, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_bronze_append)
        bronze.append_new_files(lake, landing_dir)
    write_lines(tmp_path / "b.csv", [EVENT_CSV.header, make_event_line(2)])
    write_lines(tmp_path / "c.csv", [EVENT_CSV.header])
    version_count = bronze.append_new_files(lake, landing_dir).version_count()
    assert bronze.append_new_files(lake, landing_dir).version_count() == version_count
    assert_rows(
        bronze.loaded_files(lake),
        [("a[1].csv", 1, 2), ("b.csv", 2, 1), ("c.csv", 2, 0)],
    )


def test_silver_resumes_from_last_batch_and_skips_existing_records(spark, lake):
    silver_table = lake.table(SILVER_TABLE)
    january_events = [make_raw_event("a"), make_raw_event("untimed", None)]
    february_events = [make_raw_event("b", landed="2025-02-01 00:00:00")]
    later_events = [
        make_raw_event("c", landed="2025-02-28 23:59:59"),
        make_raw_event("a", "2025-01-10T12:00:00Z", landed="2025-04-01 00:00:00"),
        make_raw_event("untimed", "?", landed="2025-04-01 00:00:00"),
    ]
    initial_df, full_df = (
        create_df(spark, january_events + february_events + extra, RAW_EVENTS)
        for extra in ([], later_events)
    )
    assert incremental.catch_up_silver(silver_table, initial_df) == [
        "2025-01-01",
        "2025-02-01",
    ]
    assert incremental.catch_up_silver(silver_table, full_df) == [
        "2025-02-01",
        "2025-04-01",
    ]
    assert incremental.catch_up_silver(silver_table, full_df) == ["2025-04-01"]
    assert [row.row_count for row in silver_table.history().collect()] == [4, 4, 3, 2]
    assert_rows(silver_table.read(), build_silver(full_df))


@pytest.mark.parametrize("quoting", ["raw", "rfc4180"])
def test_incremental_silver_load_matches_full_build(lake, landed, tmp_path, quoting):
    refresh_layers(lake, *landed, quoting=quoting)
    landing_dir = write_lines(
        tmp_path / "events" / "2.csv",
        [EVENT_CSV.header, make_event_line(1), make_event_line(4, item="")],
    )
    silver_table = lake.table(SILVER_TABLE)
    bronze_table = bronze.append_new_files(lake, landing_dir)
    assert [
        incremental.catch_up_from_bronze(silver_table, bronze_table) for _ in range(2)
    ] == [1, 0]
    assert_rows(silver_table.read(), build_silver(bronze_table.read(), quoting=quoting))


def test_silver_without_record_hashes_rejects_incremental_batches(spark, lake):
    silver_table = lake.table(SILVER_TABLE)
    raw_df = create_df(spark, [make_raw_event("a")], RAW_EVENTS)
    silver_table.replace(build_silver(raw_df))
    with pytest.raises(ValueError, match="digests"):
        incremental.add_delivery(silver_table, raw_df)


def test_loading_batch_spanning_many_days_is_idempotent(spark, lake):
    days = [date(2000, 1, 1) + timedelta(offset) for offset in range(1005)]
    raw_df = create_df(
        spark,
        [
            make_raw_event("a", None),
            *[make_raw_event("a", day.isoformat()) for day in days],
        ],
        RAW_EVENTS,
    )
    assert [
        incremental.add_delivery(lake.table(SILVER_TABLE), raw_df) for _ in range(2)
    ] == [len(days) + 1, 0]


def test_gold_update_appends_merges_or_skips_based_on_source_changes(spark, lake):
    silver_table = lake.table(SILVER_TABLE)
    product_table = lake.table(PRODUCT_TABLE)
    product_table.replace(create_df(spark, [make_product("tv", "1")], PRODUCTS))
    for event_id in "ab":
        incremental.add_delivery(
            silver_table, create_df(spark, [make_raw_event(event_id)], RAW_EVENTS)
        )
        update_gold(lake)
    product_table.replace(create_df(spark, [make_product("tv", "2")], PRODUCTS))
    update_gold(lake)
    gold_table = update_gold(lake)
    assert [row.operation for row in gold_table.history().collect()] == [
        "merge",
        "compact",
        "append",
        "replace",
    ]
    assert json.loads(gold_table.version().parameters) == {
        "sources": {SILVER_TABLE: 1, PRODUCT_TABLE: 1},
        "replaced_keys": 1,
    }
    assert_rows(gold_table.read(1).select("price"), [(1,), (1,)])
    assert_rows(gold_table.read().select("price"), [(2,), (2,)])


def test_catalog_change_rewrites_only_affected_buckets(spark, lake, configure):
    configure({"spark.sql.files.openCostInBytes": "1g"})
    silver_table = lake.table(SILVER_TABLE)
    product_table = lake.table(PRODUCT_TABLE)
    product_id = when(col("id") % 2 == 0, "best seller").otherwise(
        (col("id") % 200).cast("string")
    )
    silver_table.replace(
        spark.range(2000, numPartitions=4).select(
            col("id").alias("user_id"), product_id.alias("product_id")
        )
    )
    base_products = [make_product(str(i), "1") for i in range(200)]

    def update_and_get_rewritten_parts(*extra_products):
        previous_parts = (
            lake.table(GOLD_TABLE).version().parts
            if lake.table(GOLD_TABLE).exists()
            else []
        )
        product_table.replace(
            create_df(spark, [*base_products, *extra_products], PRODUCTS)
        )
        gold_table = update_gold(lake)
        assert_rows(
            gold_table.read(), build_gold(silver_table.read(), product_table.read())
        )
        return [
            part for part in gold_table.version().parts if part not in previous_parts
        ]

    assert len(update_and_get_rewritten_parts(make_product("best seller", "1"))) > 20
    (bucket,) = update_and_get_rewritten_parts(make_product("best seller", "2"))
    assert len(lake.root.find(f"{bucket.folder}/*.parquet")) == 4
    assert (
        update_and_get_rewritten_parts(make_product("best seller", "2", name="renamed"))
        == []
    )
    assert (
        len(update_and_get_rewritten_parts(*[make_product("best seller", "2")] * 2))
        == len(update_and_get_rewritten_parts())
        == 1
    )
