"""Conversion funnel and cart abandonment reports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, try_divide, when

from cartlake.functions.measures import funnel_counts, is_event, money_total
from cartlake.functions.times import DAY, micros, micros_between, time_slot
from cartlake.operators.joins import join_summary
from cartlake.operators.rows import not_null, union_all
from cartlake.schemas import CART_ADD, PURCHASE, VIEW

_USER_PRODUCT_KEYS = ["user_id", "product_id"]


def category_funnel(gold: DataFrame) -> DataFrame:
    """Compute event and distinct user counts per funnel step, revenue and purchases per view for each category.

    Pre-aggregating by user produces all three distinct counts from a single shuffle.
    """
    user_metrics = gold.groupBy("category", "user_id").agg(
        *funnel_counts(),
        money_total(when(is_event(PURCHASE), col("price"))).alias("revenue"),
    )
    user_count_cols = {
        "view_count": "viewers",
        "cart_adds": "cart_users",
        "purchases": "buyers",
    }
    return user_metrics.groupBy("category").agg(
        *[F.sum(step).alias(step) for step in user_count_cols],
        *[
            count(when(col(step) > 0, col("user_id"))).alias(name)
            for step, name in user_count_cols.items()
        ],
        money_total("revenue").alias("revenue"),
        try_divide(F.sum("purchases"), F.sum("view_count")).alias("conversion"),
    )


def filter_funnel_events(events: DataFrame) -> DataFrame:
    """Return views, cart adds and purchases with a non-null user ID, product ID and event time."""
    steps = events.filter(col("event_type").isin(VIEW, CART_ADD, PURCHASE))
    return steps.filter(not_null(*_USER_PRODUCT_KEYS, "event_time")).select(
        *_USER_PRODUCT_KEYS, "event_type", "event_time"
    )


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count the users who viewed each product, then added it to the cart, then purchased it.

    Equal timestamps count as in order. A user converts if and only if a cart add falls between their first
    view and last purchase, so no per-user sort is needed. Checking the first and last cart add is enough
    unless they fall on opposite sides of that interval; only then are the remaining adds checked.
    """
    funnel_events = filter_funnel_events(events)
    event_time = col("event_time")
    first_view = col("first_view")
    last_purchase = col("last_purchase")
    first_add = col("first_add")
    last_add = col("last_add")
    viewers = (
        funnel_events.groupBy(_USER_PRODUCT_KEYS)
        .agg(
            F.min(when(is_event(VIEW), event_time)).alias("first_view"),
            F.min(when(is_event(CART_ADD), event_time)).alias("first_add"),
            F.max(when(is_event(CART_ADD), event_time)).alias("last_add"),
            F.max(when(is_event(PURCHASE), event_time)).alias("last_purchase"),
        )
        .filter(first_view.isNotNull())
    )
    initial_flags = viewers.select(
        "product_id",
        first_view,
        (last_add >= first_view).alias("carted"),
        (
            first_add.between(first_view, last_purchase)
            | last_add.between(first_view, last_purchase)
        ).alias("bought"),
    )
    ambiguous_viewers = viewers.filter(
        (first_add < first_view) & (last_purchase < last_add)
    )
    additional_buyers = (
        join_summary(
            funnel_events.filter(is_event(CART_ADD)),
            ambiguous_viewers,
            _USER_PRODUCT_KEYS,
        )
        .filter(event_time.between(first_view, last_purchase))
        .select(*_USER_PRODUCT_KEYS, lit(True).alias("bought"))
        .distinct()
    )
    funnel_flags = union_all([initial_flags, additional_buyers])
    return funnel_flags.groupBy("product_id").agg(
        count("first_view").alias("viewed_users"),
        count_if("carted").alias("carted_users"),
        count_if("bought").alias("bought_users"),
    )


def abandoned_carts(silver: DataFrame, patience: timedelta = DAY) -> DataFrame:
    """Summarize cart adds not followed by a purchase within ``patience`` (inclusive), per user and product.

    Events are grouped into time buckets of that length. Each add only needs the last purchase in its bucket
    and the first in the next, so it joins to one aggregate row instead of every purchase for that key.
    """
    event_time = col("event_time")
    funnel_events = filter_funnel_events(silver).withColumn(
        "slot", time_slot(event_time, patience)
    )
    purchases = funnel_events.filter(is_event(PURCHASE))
    purchase_bounds = (
        purchases.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(*_USER_PRODUCT_KEYS, (col("slot") - col("ahead")).alias("slot"))
        .agg(
            F.max(when(col("ahead") == 0, event_time)).alias("last_in_slot"),
            F.min(when(col("ahead") == 1, event_time)).alias("first_in_next"),
        )
    )
    is_converted = (col("last_in_slot") >= event_time) | (
        micros_between(event_time, "first_in_next") <= micros(patience)
    )
    adds = join_summary(
        funnel_events.filter(is_event(CART_ADD)),
        purchase_bounds,
        [*_USER_PRODUCT_KEYS, "slot"],
        "left",
    )
    abandoned = adds.filter(~is_converted.eqNullSafe(True)).select(
        *_USER_PRODUCT_KEYS, event_time.alias("abandoned_at")
    )

    last_abandoned = F.max("abandoned_at")
    return (
        union_all(
            [
                abandoned,
                purchases.select(*_USER_PRODUCT_KEYS, event_time.alias("bought_at")),
            ]
        )
        .groupBy(_USER_PRODUCT_KEYS)
        .agg(
            count("abandoned_at").alias("abandoned_adds"),
            last_abandoned.alias("last_abandoned_at"),
            (F.max("bought_at") > last_abandoned)
            .eqNullSafe(True)
            .alias("bought_later"),
        )
        .filter("abandoned_adds > 0")
    )
