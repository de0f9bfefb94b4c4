"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_millis, when

from cartlake.analytics import funnels, revenue, shoppers
from cartlake.analytics.queries import (
    double_click_removal,
    user_profiles,
    user_sessions,
)
from cartlake.operators.diff import diff_rows
from cartlake.operators.joins import join_summary
from cartlake.plans import incremental
from cartlake.plans.gold import build_gold
from cartlake.plans.queries import silver_rows
from cartlake.plans.silver import SILVER_TABLE, build_silver
from cartlake.quality.queries import silver_quarantine
from cartlake.schemas import CART_ADD, PURCHASE, RAW_EVENTS, VIEW
from cartlake.session import materialize
from cartlake.sources.inputs import read_input
from tests.builders import create_df, make_raw_event

TYPED_FROM_JSON_MARKER = "from_json(StructField("


def get_final_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling broadcast joins and lowering the AQE skew thresholds to kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.fixture(scope="module")
def hot_events(spark):
    """Return one minute of skewed events, 90% of which share the same user and product."""
    row_id, is_hot = col("id"), col("id") % 10 > 0
    key = when(is_hot, "hot").otherwise((row_id % 1000).cast("string"))
    return materialize(
        spark.range(60_000, numPartitions=8).select(
            key.alias("user_id"),
            key.alias("product_id"),
            lit([CART_ADD, VIEW, CART_ADD, PURCHASE, CART_ADD, CART_ADD, CART_ADD])[
                row_id % 7
            ].alias("event_type"),
            timestamp_millis(row_id * 7919 % 60_000).alias("event_time"),
        )
    )


def test_gold_from_raw_events_shuffles_once_and_parses_once(spark, sample_dir):
    raw_df, products_df = (
        read_input(spark, sample_dir, name) for name in ("raw_events", "products")
    )
    plan = get_final_plan(build_gold(build_silver(raw_df), products_df))
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count(TYPED_FROM_JSON_MARKER),
    ) == (1, 1)
    assert re.search(
        r"from_json.*Exchange hashpartitioning[^\n]*\n[^\n]*HashAggregate",
        plan,
        re.DOTALL,
    )
    assert "product_name" not in plan


def test_silver_query_deduplicates_map_side_before_single_shuffle(spark, sample_dir):
    plan = get_final_plan(silver_rows(spark, sample_dir))
    assert plan.count("Exchange") == 1 and re.search(
        r"Exchange hashpartitioning[^\n]*\n[^\n]*HashAggregate", plan
    )


@pytest.mark.parametrize(
    "query", [user_sessions, double_click_removal, user_profiles, silver_quarantine]
)
def test_raw_events_are_scanned_and_parsed_once(
    spark, sample_dir, written_plans, configure, query
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = get_final_plan(query(spark, sample_dir)) + "".join(written_plans)
    assert (plans.count("raw_events.parquet"), plans.count(TYPED_FROM_JSON_MARKER)) == (
        1,
        1,
    )


def test_diff_explodes_only_rows_of_changed_keys(spark):
    old_df = spark.range(100).withColumn("price", col("id"))
    plan = get_final_plan(diff_rows(old_df, old_df.replace(7, 700, "price"), ["id"]))
    assert re.search(r"Generate explode.*LeftSemi", plan, re.DOTALL)


def test_top_products_pushes_down_purchase_filter_and_limits_before_shuffle(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    raw_df, products_df = (
        read_input(spark, sample_dir, name) for name in ("raw_events", "products")
    )
    plan = get_final_plan(revenue.top_products(build_silver(raw_df), products_df))
    assert f"PushedFilters: [EqualNullSafe(event_type,{PURCHASE})]" in plan
    assert re.search(r"WindowGroupLimit[^\n]*Partial", plan)


def test_batch_reads_only_record_hashes_of_matching_partitions_without_shuffle(
    spark, lake, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    silver_table = lake.table(SILVER_TABLE)
    batch_dates = ["2025-01-10", "1970-01-01", None]
    existing_dates = {
        *batch_dates,
        *[(date(2025, 1, 1) + timedelta(offset)).isoformat() for offset in range(90)],
    }
    incremental.add_delivery(
        silver_table,
        create_df(
            spark, [make_raw_event("old", day) for day in existing_dates], RAW_EVENTS
        ),
    )
    batch_df = create_df(
        spark,
        [
            make_raw_event(event_id, day)
            for event_id in ("old", "new")
            for day in batch_dates
        ],
        RAW_EVENTS,
    )
    new_records_df = incremental.find_new_records(silver_table, batch_df)
    assert (
        len([path for path in new_records_df.inputFiles() if "silver_events" in path])
        == 3
    )
    plan = get_final_plan(new_records_df)
    assert (
        "ReadSchema: struct<_record_key:binary>" in plan
        and "Exchange hashpartitioning" not in plan
    )
    assert [row.event_id for row in new_records_df.collect()] == ["new"] * 3


def test_batch_of_new_dates_is_shuffled_once_and_written_once(
    spark, lake, as_if_large, written_plans
):
    silver_table = lake.table(SILVER_TABLE)
    incremental.add_delivery(
        silver_table,
        create_df(spark, [make_raw_event("old", "2025-01-01")], RAW_EVENTS),
    )
    written_plans.clear()
    assert (
        incremental.add_delivery(
            silver_table,
            create_df(spark, [make_raw_event("new", "2025-01-02")] * 2, RAW_EVENTS),
        )
        == 1
    )
    assert [plan.count("Exchange") for plan in written_plans] == [1]


def test_large_partitions_are_compacted_without_shuffle(spark, lake, written_plans):
    table = lake.table("silver.numbers")
    for start in (0, 15_000):
        table.append(
            table.stage(
                spark.range(start, start + 15_000).withColumn("day", col("id") % 2),
                by="day",
            )
        )
    assert [(part.key, part.row_count) for part in table.compact().parts] == [
        ("0", 15_000),
        ("1", 15_000),
    ]
    assert table.file_count() == 2 and "Exchange" not in "".join(written_plans)
    assert sorted(row.id for row in table.read(keys={"1"}).collect()) == list(
        range(1, 30_000, 2)
    )


def test_join_summary_uses_skew_join_for_hot_key(hot_events, as_if_large):
    summary_df = hot_events.groupBy("user_id").count()
    assert "skew=true" not in get_final_plan(hot_events.join(summary_df, "user_id"))
    assert "skew=true" in get_final_plan(
        join_summary(hot_events, summary_df, ["user_id"])
    )


def test_gold_uses_skew_join_for_hot_product(spark, hot_events, as_if_large):
    catalog_df = materialize(
        hot_events.selectExpr("product_id", "'x' AS category", "1 AS price").distinct()
    )
    assert "skew=true" in get_final_plan(
        build_gold(hot_events.withColumn("seen_at", col("event_time")), catalog_df)
    )


@pytest.mark.parametrize(
    ("limit", "join"),
    [
        ("10m", "BroadcastHashJoin"),
        ("2k", "ShuffledHashJoin(skew=true)"),
        ("1", "SortMergeJoin"),
    ],
)
def test_gold_uses_sort_merge_join_only_when_catalog_is_too_large_to_hash(
    spark, hot_events, as_if_large, configure, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    product_ids_df = spark.range(1001, numPartitions=1).selectExpr(
        "if(id < 1000, string(id), 'hot') AS product_id"
    )
    gold_df = build_gold(
        hot_events.withColumn("seen_at", col("event_time")),
        materialize(
            product_ids_df.selectExpr("product_id", "'x' AS category", "1 AS price")
        ),
    )
    assert join in get_final_plan(gold_df)
    assert gold_df.count() == hot_events.count()


def test_abandoned_carts_uses_skew_join_for_hot_key(hot_events, as_if_large):
    assert "skew=true" in get_final_plan(funnels.abandoned_carts(hot_events))


def test_user_sessions_uses_skew_join_for_session_with_many_products(
    spark, as_if_large
):
    crawler_events_df = spark.range(3_000_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 'crawler', string(id % 1000)) AS user_id",
        "string(id) AS product_id",
        f"'{VIEW}' AS event_type",
        "timestamp_millis(id % 60000) AS event_time",
    )
    assert "skew=true" in get_final_plan(shoppers.user_sessions(crawler_events_df))


def test_ordered_funnel_reuses_exchange_for_pair_aggregation(hot_events, as_if_large):
    assert "ReusedExchange" in get_final_plan(funnels.ordered_funnel(hot_events))
