"""Reconciliation of the rows that are deduplicated, dropped or duplicated between layers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_seconds,
    when,
)

from cartlake.functions.measures import is_event, total
from cartlake.functions.times import DAY, micros, micros_between, utc_day
from cartlake.operators.joins import join_summary
from cartlake.operators.merge import find_duplicate_keys
from cartlake.operators.rows import not_null, union_all
from cartlake.plans.silver import get_first_arrivals
from cartlake.schemas import PAYLOAD, PURCHASE


def _count_by_product_id(
    silver: DataFrame, products: DataFrame, **conditions: Column
) -> DataFrame:
    """Return each product id's ``event_count``, number of events matching each condition, and ``product_rows``."""
    flags = {"event_count": lit(True)} | conditions
    events = silver.select(
        "product_id", *[flag.alias(name) for name, flag in flags.items()]
    )
    catalog = products.select(
        "product_id", col("product_id").isNotNull().alias("product_rows")
    )
    counts = [count_if(name).alias(name) for name in (*flags, "product_rows")]
    return union_all([events, catalog]).groupBy("product_id").agg(*counts)


def find_product_mismatches(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Return the product ids whose events the Gold join drops ("no_id", "unknown") or duplicates ("repeated")."""
    events = col("event_count")
    matches = col("product_rows")
    problem = (
        when(col("product_id").isNull(), "no_id")
        .when(matches == 0, "unknown")
        .otherwise("repeated")
    )
    product_counts = _count_by_product_id(
        silver, products, purchases=is_event(PURCHASE)
    )
    return product_counts.filter((events > 0) & (matches != 1)).select(
        "product_id",
        problem.alias("problem"),
        events,
        "purchases",
        matches,
        (events * matches).alias("gold_rows"),
    )


def reconcile_load(
    bronze: DataFrame,
    silver: DataFrame,
    products: DataFrame,
    gold: DataFrame | None = None,
) -> DataFrame:
    """Return a single row that reconciles the row counts from Bronze to Gold.

    In a correct load, ``gold_rows`` is ``silver_rows - no_product_rows - unknown_product_rows +
    multiplied_rows``. If ``gold`` is not given, ``gold_rows`` is the expected Gold row count.
    """
    events = col("event_count")
    matches = col("product_rows")
    has_id = col("product_id").isNotNull()
    product_counts = _count_by_product_id(
        silver,
        products,
        untimed=col("event_time").isNull(),
        empty=~greatest(*[col(name).isNotNull() for name in PAYLOAD.names]),
    )
    totals = product_counts.agg(
        total(events).alias("silver_rows"),
        total("untimed").alias("null_time_rows"),
        total("empty").alias("empty_payload_rows"),
        total(when(~has_id, events)).alias("no_product_rows"),
        total(when(has_id & (matches == 0), events)).alias("unknown_product_rows"),
        count_if(matches > 1).alias("repeated_product_ids"),
        total(when(matches > 1, events * (matches - 1))).alias("multiplied_rows"),
        total(events * matches).alias("gold_rows"),
    )

    def count_rows(df: DataFrame) -> Column:
        return df.agg(count("*")).scalar()

    return totals.select(
        count_rows(bronze).alias("bronze_rows"),
        (count_rows(bronze) - col("silver_rows")).alias("duplicate_rows"),
        "silver_rows",
        "null_time_rows",
        "empty_payload_rows",
        "no_product_rows",
        "unknown_product_rows",
        count_rows(products).alias("product_rows"),
        "repeated_product_ids",
        "multiplied_rows",
        (col("gold_rows") if gold is None else count_rows(gold)).alias("gold_rows"),
    )


def filter_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return the rows whose non-null ``event_id`` occurs more than once. Only the ids are shuffled to find them."""
    return join_summary(
        events, find_duplicate_keys(events, ["event_id"]), ["event_id"], "left_semi"
    )


def find_id_conflicts(silver: DataFrame) -> DataFrame:
    """Return the event ids with multiple Silver rows, and the ``differing_columns`` of those rows."""
    value_columns = [name for name in silver.columns if name != "event_id"]

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    distinct_df = silver.filter(not_null("event_id")).groupBy(silver.columns).count()
    id_stats = distinct_df.groupBy("event_id").agg(
        F.sum("count").alias("silver_rows"),
        count("*").alias("distinct_rows"),
        concat_ws(
            ",", *[when(has_conflict(name), name) for name in value_columns]
        ).alias("differing_columns"),
    )
    return id_stats.filter(col("silver_rows") > 1)


def compute_arrival_delays(raw: DataFrame) -> DataFrame:
    """Compute first-arrival delays for each event day, and the time at which the day was complete.

    A record is late if it landed more than a day after its event time, and early if before. Redeliveries are ignored.
    """
    delay = micros_between("event_time", "landed_at")
    return (
        get_first_arrivals(raw)
        .filter("event_time IS NOT NULL")
        .groupBy(utc_day("event_time").alias("event_day"))
        .agg(
            count("*").alias("event_count"),
            count_if(delay > micros(DAY)).alias("late_events"),
            count_if(delay < 0).alias("early_events"),
            unix_seconds(timestamp_micros(F.max(delay))).alias("max_delay_seconds"),
            F.max("landed_at").alias("complete_at"),
        )
    )


def compare_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count, per event day, each feed's rows (``<name>_rows``), distinct users, and users seen in multiple feeds.

    Every feed needs ``user_id`` and a typed ``event_time``. Rows without an event time are grouped under a null day.
    """
    events = union_all(
        feed.select(
            utc_day("event_time").alias("event_day"), "user_id", lit(name).alias("feed")
        )
        for name, feed in feeds.items()
    )
    per_user = events.groupBy("event_day", "user_id").agg(
        *[count_if(col("feed") == name).alias(f"{name}_rows") for name in feeds]
    )
    feed_count = sum((col(f"{name}_rows") > 0).cast("int") for name in feeds)
    return per_user.groupBy("event_day").agg(
        *[F.sum(f"{name}_rows").alias(f"{name}_rows") for name in feeds],
        count("user_id").alias("user_count"),
        count_if(col("user_id").isNotNull() & (feed_count > 1)).alias(
            "multi_feed_users"
        ),
    )
