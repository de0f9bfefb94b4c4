"""User behavior analytics: sessionization, double-click deduplication and user profiles."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
    xxhash64,
)

from cartlake.functions.measures import is_event, money_total, total
from cartlake.functions.times import time_slot
from cartlake.operators.gaps import SLOT, assign_session_starts, deduplicate_bursts
from cartlake.operators.joins import join_summary
from cartlake.operators.rows import not_null
from cartlake.schemas import ELECTRONICS, PURCHASE
from cartlake.session import materialize

SESSION_GAP = timedelta(minutes=30)
DOUBLE_CLICK_GAP = timedelta(seconds=2)
DEMOGRAPHICS = ["age", "gender", "monthly_income_k", "region"]


def user_sessions(silver: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session with start and end times and event, distinct product and purchase counts.

    A session ends after inactivity longer than ``gap``. The window runs only over time bucket aggregates. Counts
    per bucket and product are joined to their session, so even a very long session is aggregated across many tasks.
    """
    bucket_counts = materialize(
        silver.filter(not_null("user_id", "event_time"))
        .groupBy("user_id", time_slot("event_time", gap).alias(SLOT), "product_id")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count("*").alias("event_count"),
            count_if(is_event(PURCHASE)).alias("purchases"),
        )
    )
    bucket_bounds = bucket_counts.groupBy("user_id", SLOT).agg(
        F.min("first_seen").alias("session_start"),
        F.max("last_seen").alias("session_end"),
    )
    return (
        join_summary(
            bucket_counts,
            assign_session_starts(bucket_bounds, "user_id", gap),
            ["user_id", SLOT],
        )
        .groupBy("user_id", "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            count_distinct("product_id").alias("product_count"),
            F.sum("purchases").alias("purchases"),
        )
    )


def drop_double_clicks(
    silver: DataFrame, gap: timedelta = DOUBLE_CLICK_GAP
) -> DataFrame:
    """Drop events that repeat an action within ``gap`` (inclusive) under a different event ID.

    Rows with a null user ID or event time can't be compared and are all kept. They are scanned separately,
    so pass a materialized DataFrame.
    """
    has_keys = col("user_id").isNotNull() & col("event_time").isNotNull()
    return deduplicate_bursts(
        silver.filter(has_keys), "event_time", "event_id", gap
    ).union(silver.filter(~has_keys))


def user_profiles(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per user with activity, the latest non-null value of each demographic, purchases and spend.

    For demographics, null event times sort as oldest and ties are broken by the greatest value.
    """
    latest_demographics = [
        F.max(when(col(name).isNotNull(), struct("event_time", name))).alias(name)
        for name in DEMOGRAPHICS
    ]
    # Put the hash first in the grouping key: these aggregations are sort-based and user IDs share long prefixes.
    user_keys = xxhash64("user_id").alias("user_hash"), "user_id"
    activity = (
        silver.filter(not_null("user_id"))
        .groupBy(
            *user_keys, when(is_event(PURCHASE), col("product_id")).alias("product_id")
        )
        .agg(
            count("*").alias("events"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            *latest_demographics,
        )
    )
    product_totals = products.groupBy("product_id").agg(
        count("*").alias("listings"),
        count_if(col("category") == ELECTRONICS).alias("electronics"),
        F.sum("price").cast("decimal(24,2)").alias("price"),
    )
    event_count = col("events")
    return (
        join_summary(activity, product_totals, ["product_id"], "left")
        .groupBy(*user_keys)
        .agg(
            F.sum(event_count).alias("event_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *[F.max(name)[name].alias(name) for name in DEMOGRAPHICS],
            total(event_count * col("listings")).alias("purchases"),
            total(event_count * col("electronics")).alias("electronics_purchases"),
            money_total(event_count * col("price")).alias("spend"),
        )
        .drop("user_hash")
    )
