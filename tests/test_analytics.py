"""Tests for approximate reports against exact results, and for incremental refreshes of the daily revenue table."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, timestamp_seconds, when

from cartlake.analytics import queries, revenue, sketches
from cartlake.expected import load_expected_sql
from cartlake.schemas import PRODUCTS, PURCHASE, RAW_EVENTS
from cartlake.sources.inputs import read_input
from tests.builders import create_df, make_product, make_raw_event
from tests.compare import assert_rows, connect_duckdb, collect_rows


def query_exact_results(data_dir, query_name, select_sql):
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH rows AS ({load_expected_sql()[query_name]}) {select_sql}")
        .fetchall()
    )


def assert_near_rank(value, sorted_values, quantile, tolerance):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    max_rank_error = tolerance * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - max_rank_error
        <= quantile * len(sorted_values)
        <= max_rank + max_rank_error
    )


def test_table_preview_returns_100_source_rows(spark, sample_dir):
    preview_counts = Counter(collect_rows(queries.table_preview(spark, sample_dir)))
    assert preview_counts.total() == 100 and preview_counts <= Counter(
        collect_rows(read_input(spark, sample_dir, "daily_forecasts"))
    )


def test_forecast_profile_has_exact_stats_and_approximate_quartiles(spark, sample_dir):
    forecasts_pdf = connect_duckdb(sample_dir).table("daily_forecasts").df()
    profile = queries.forecast_profile(spark, sample_dir).collect()
    assert len(profile) == 9
    for row in profile:
        values = forecasts_pdf[row.column_name].dropna()
        assert row.value_count == len(values)
        if row.min_text is not None:
            assert (row.min_text, row.max_text, row.p50) == (
                values.min(),
                values.max(),
                None,
            )
            continue
        stats = row.mean_value, row.stddev_value, row.min_value, row.max_value
        assert stats == pytest.approx(
            (values.mean(), values.std(), values.min(), values.max())
        )
        for value, quantile in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            assert_near_rank(value, sorted(values), quantile, 0.001)


def test_merged_sketches_count_returning_users_once(spark):
    events_df = spark.range(400_000).select(
        timestamp_seconds(col("id") * 5).alias("event_time"),
        (col("id") % 100_000).cast("string").alias("user_id"),
        when(col("id") == 0, "").alias("product_id"),
    )
    overall = sketches.active_users(events_df).filter("grain = 'all'").first()
    assert (overall.approx_users, overall.approx_products) == (
        pytest.approx(100_000, rel=0.04),
        1,
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    user_id = (
        when(bucket < 10, "one percent")
        .when(bucket < 14, "too rare")
        .when(bucket < 400, None)
    )
    events_df = spark.range(300_000).select(
        user_id.otherwise(col("id").cast("string")).alias("user_id"),
        (col("id") % 100).cast("string").alias("product_id"),
    )
    actual_counts = {
        row[:2]: row[2] for row in collect_rows(sketches.find_heavy_hitters(events_df))
    }
    expected_keys = [
        ("user", "one percent"),
        *[("product", str(index)) for index in range(100)],
    ]
    assert actual_counts == pytest.approx(dict.fromkeys(expected_keys, 3000), abs=750)


def test_daily_revenue_includes_late_purchases_and_ignores_duplicates(spark, lake):
    def make_purchase(event_id, day, landed_at, user_id="ana"):
        return make_raw_event(
            event_id,
            f"2025-01-{day} 23:30:00",
            user=user_id,
            kind=PURCHASE,
            landed=landed_at,
        )

    january_rows = [
        make_purchase("a", 10, "2025-01-11"),
        make_purchase("b", 20, "2025-01-21"),
    ]
    late_rows = [
        make_purchase("c", 10, "2025-02-01"),
        make_purchase("d", 10, "2025-02-01", "bea"),
        make_purchase("b", 20, "2025-03-01"),
    ]
    catalog_df = create_df(spark, [make_product("tv", "10")], PRODUCTS)
    revenue.refresh_daily_revenue(
        lake, create_df(spark, january_rows, RAW_EVENTS), catalog_df
    )
    for _ in range(2):
        revenue_table = revenue.refresh_daily_revenue(
            lake, create_df(spark, january_rows + late_rows, RAW_EVENTS), catalog_df
        )
        assert revenue_table.version_count() == 3
        assert_rows(
            revenue_table.read(),
            [
                (date(2025, 1, 10), "Casa", 3, 2, 30),
                (date(2025, 1, 20), "Casa", 1, 1, 10),
            ],
        )
    assert_rows(revenue_table.read(0).select("purchases"), [(1,), (1,)])
