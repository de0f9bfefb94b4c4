"""Tests comparing generic operators with brute-force implementations on random data with half the rows on one key."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, count, desc, lit

from cartlake.operators import gaps, joins, ordered
from cartlake.operators.diff import diff_rows
from cartlake.operators.profile import mean_by_calendar_period, exact_profile, profile
from cartlake.operators.rows import flatten_struct, preview
from tests.builders import create_df, parse_naive_utc, parse_utc
from tests.compare import assert_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_stripes")

SKEWED_KEYS = ["hot", "hot", "hot", "a", "b", None]


@pytest.fixture
def dice():
    return random.Random(7)


def test_running_totals_continue_across_range_partitions(spark, dice):
    rows = [
        (dice.choice(SKEWED_KEYS), dice.randrange(60), dice.randrange(5))
        for _ in range(400)
    ]
    partitioned_df = ordered.with_range_partition_id(
        create_df(spark, rows, "key string, at int, amount int"), "key", "at"
    )
    assert (
        partitioned_df.filter("key = 'hot'")
        .select(ordered.RANGE_PARTITION_ID)
        .distinct()
        .count()
        > 2
    )

    def sum_until(key, max_ts):
        return sum(
            amount for row_key, ts, amount in rows if row_key == key and ts <= max_ts
        )

    totals_df = ordered.with_running_totals(partitioned_df, ["key"], "at", ["amount"])
    assert_rows(
        totals_df.select("key", "at", "amount_so_far", "amount_overall"),
        [
            (key, ts, sum_until(key, ts), sum_until(key, math.inf))
            for key, ts, _ in rows
        ],
    )


def test_row_index_is_contiguous_when_most_scores_tie(spark, dice):
    rows = [(dice.choice([0.5, 0.5, dice.random()]), f"user{i}") for i in range(300)]
    order_by = [desc("score"), "name"]
    ranked_df, row_count = ordered.with_row_index(
        create_df(spark, rows, "score double, name string"), order_by, "position"
    )
    assert row_count == 300
    assert_rows(
        ranked_df,
        [
            (*row, index)
            for index, row in enumerate(sorted(rows, key=lambda row: (-row[0], row[1])))
        ],
    )


def test_as_of_join_handles_skewed_keys_and_timestamps(spark, dice):
    def sample_timestamp():
        return dice.choice([50, 50, dice.randrange(100), dice.randrange(100), None])

    facts = [
        (fact_id, dice.choice(SKEWED_KEYS), sample_timestamp())
        for fact_id in range(400)
    ] * 2
    changes = [
        (dice.choice(SKEWED_KEYS), sample_timestamp(), serial) for serial in range(40)
    ]

    def get_latest_serial(key, ts):
        if key is None or ts is None:
            return None
        candidates = [
            (change_ts, serial)
            for change_key, change_ts, serial in changes
            if change_key == key and change_ts is not None
        ]
        return max(
            (change for change in candidates if change[0] <= ts), default=(None, None)
        )[1]

    joined_df = joins.join_as_of(
        create_df(spark, facts, "id int, key string, at int"),
        create_df(spark, changes, "key string, changed int, serial int"),
        "key",
        "at",
        ["changed", "serial"],
        "change",
    )
    assert_rows(
        joined_df.select("id", "change.serial"),
        [(fact_id, get_latest_serial(key, ts)) for fact_id, key, ts in facts],
    )


def test_incremental_sessionization_matches_full_recompute(spark, dice):
    gap = timedelta(minutes=30)
    events = [
        (dice.choice(SKEWED_KEYS[:-1]), 10 * dice.randrange(-150, 150))
        for _ in range(300)
    ]
    expected = []
    for user, minute in sorted(events):
        event_time = parse_naive_utc("1970-01-01") + timedelta(minutes=minute)
        if expected and expected[-1][0] == user and event_time - expected[-1][2] <= gap:
            expected[-1][2:] = event_time, expected[-1][3] + 1
        else:
            expected.append([user, event_time, event_time, 1])

    def build_spans(batch):
        rows = [
            (user, parse_utc("1970-01-01") + timedelta(minutes=minute))
            for user, minute in batch
        ]
        events_df = create_df(spark, rows, "user string, at timestamp")
        return gaps.aggregate_slot_spans(
            events_df, "user", "at", gap, count("*").alias("events")
        ).drop(gaps.SLOT)

    initial_sessions_df = gaps.merge_spans(
        build_spans(events[:150]), "user", gap, ["events"]
    )
    assert_rows(
        gaps.merge_spans(
            initial_sessions_df.unionByName(build_spans(events[150:])),
            "user",
            gap,
            ["events"],
        ),
        expected,
    )


def test_bursts_are_deduplicated_across_slot_and_block_boundaries(spark, dice):
    gap = timedelta(seconds=2)
    block_boundaries = [
        parse_utc("1970-01-01") + gap * gaps.SLOTS_PER_BLOCK * i for i in range(-3, 9)
    ]
    rows = [
        (
            dice.choice([None, "x", "y"]),
            dice.choice(SKEWED_KEYS),
            dice.choice(block_boundaries) + gap / 4 * dice.randrange(-12, 12),
        )
        for _ in range(200)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[1] or "", row[2], row[0] or ""))
    expected = [
        (*row[:2], row[2].replace(tzinfo=None))
        for prev_row, row in zip([None, *sorted_rows], sorted_rows, strict=False)
        if prev_row is None or prev_row[1] != row[1] or row[2] - prev_row[2] > gap
    ]
    deduplicated_df = gaps.deduplicate_bursts(
        create_df(spark, rows, "id string, action string, at timestamp"),
        "at",
        "id",
        gap,
    )
    assert_rows(deduplicated_df, expected)
    assert_rows(gaps.deduplicate_bursts(deduplicated_df, "at", "id", gap), expected)


def test_diff_counts_duplicates_and_compares_value_sets(spark, dice):
    def generate_rows():
        keys = [None, *range(40)]
        return [
            (dice.choice(keys), dice.choice([None, "x"]), dice.choice([None, 1]))
            for _ in range(60)
        ]

    shared_rows = [(100, "x", 1), (100, "x", 1), (101, "x", 1)]
    before = generate_rows() + shared_rows
    after = generate_rows() + shared_rows[1:]
    expected = []
    for key in {row[0] for row in before + after}:
        old, new = ([row for row in rows if row[0] == key] for rows in (before, after))
        changed_flags = [
            {row[i] for row in old} != {row[i] for row in new} if old and new else None
            for i in (1, 2)
        ]
        change_type = "updated" if old and new else "inserted" if new else "deleted"
        if Counter(old) != Counter(new):
            expected.append((key, change_type, len(old), len(new), *changed_flags))
    old_df, new_df = (
        create_df(spark, rows, "key int, a string, b int") for rows in (before, after)
    )
    assert_rows(diff_rows(old_df, new_df, ["key"]), expected)
    assert_rows(diff_rows(old_df, old_df, ["key"]), [])


def test_diff_detects_dropped_column(spark):
    df = create_df(spark, [(1, "x", 5)], "key int, a string, b int")
    assert_rows(
        diff_rows(df, df.drop("b"), ["key"]), [(1, "updated", 1, 1, False, True)]
    )


def test_exact_quartiles_use_nearest_rank(spark, dice):
    values = sorted(dice.choice([7, dice.randrange(-500, 500)]) for _ in range(402))
    rows = [(value, None, None) for value in values] + [(None, None, 3)]
    quartiles = [
        values[math.ceil(quantile * len(values)) - 1] for quantile in (0.25, 0.5, 0.75)
    ]
    expected_stats = (
        statistics.fmean(values),
        statistics.stdev(values),
        values[0],
        *quartiles,
        values[-1],
    )
    assert_rows(
        exact_profile(create_df(spark, rows, "`a.b` int, empty int, single int")),
        [
            ("a.b", 402, 1, len(set(values)), *expected_stats),
            ("empty", 0, 403, 0, *[None] * 7),
            ("single", 1, 402, 1, 3, None, 3, 3, 3, 3, 3),
        ],
    )


def test_profile_covers_only_numeric_and_string_columns(spark):
    rows = [
        (1, "b", None, date(2024, 1, 1)),
        (2, "😀", None, None),
        (6, "ﬀ", None, None),
        (None, None, None, None),
    ]
    assert_rows(
        profile(
            create_df(spark, rows, "`a.b` int, text string, empty double, day date")
        ),
        [
            ("a.b", 3, 3.0, math.sqrt(7), 1.0, 1.0, 2.0, 6.0, 6.0, None, None),
            ("text", 3, *[None] * 7, "b", "😀"),
            ("empty", 0, *[None] * 9),
        ],
    )


def test_profile_merges_many_partitions_without_losing_precision(spark):
    row_count, offset = 1_000_000, 10**12
    df = spark.range(row_count, numPartitions=40).select(
        (col("id") + offset).alias("large"), lit(math.nan)
    )
    large_stats, nan_stats = sorted(
        profile(df).collect(), key=lambda row: row.column_name != "large"
    )
    assert large_stats.stddev_value == pytest.approx(
        math.sqrt(row_count * (row_count + 1) / 12)
    )
    quartiles = [
        value - offset for value in (large_stats.p25, large_stats.p50, large_stats.p75)
    ]
    assert quartiles == pytest.approx(
        [row_count * quantile for quantile in (0.25, 0.5, 0.75)], abs=row_count * 0.001
    )
    assert (nan_stats.value_count, nan_stats.p50) == (row_count, None)


def test_calendar_means_are_in_calendar_order_and_skip_non_finite_values(spark):
    friday = date(2024, 1, 5)
    monday = date(2024, 4, 1)
    invalid_rows = [
        (friday, math.nan),
        (friday, -math.inf),
        (friday, None),
        (None, 9.0),
    ]
    df = create_df(
        spark,
        [(friday, 1.0), (friday, 2.0), (monday, 5.0), *invalid_rows],
        "day date, value double",
    )
    assert collect_rows(
        mean_by_calendar_period(df, "day", "value", "weekday", "month")
    ) == [
        ("weekday", 1, "Monday", 1, 5.0),
        ("weekday", 5, "Friday", 2, 1.5),
        ("month", 1, "January", 2, 1.5),
        ("month", 4, "April", 1, 5.0),
    ]


def test_preview_returns_rows_up_to_limit(spark):
    assert (preview(spark.range(500)).count(), preview(spark.range(5)).count()) == (
        100,
        5,
    )
    assert collect_rows(preview(spark.range(500), 2, [desc("id")])) == [(499,), (498,)]


def test_flatten_struct_preserves_column_order_and_null_struct_rows(spark):
    df = create_df(
        spark,
        [(1, {"x": 2, "y": 3}, 4), (5, None, 6)],
        "a int, s struct<x: int, y: int>, z int",
    )
    assert_rows(flatten_struct(df, "s"), [(1, 2, 3, 4), (5, None, None, 6)])
