"""Revenue reports: top products, point-in-time prices and incremental daily revenue with late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, struct, when

from cartlake.functions.measures import is_event, money_total
from cartlake.functions.times import utc_day
from cartlake.operators.joins import join_dimension, join_as_of, join_summary
from cartlake.operators.ordered import top_n_per_group
from cartlake.operators.rows import not_null
from cartlake.plans.incremental import add_delivery, load_deliveries
from cartlake.plans.silver import EVENT_DAY, SILVER_TABLE, get_payload_schema
from cartlake.schemas import PURCHASE, select_fields
from cartlake.tables import Lake, Table
from cartlake.tables.table import collect_part_keys

PURCHASE_TABLE = "silver.purchases"
DAILY_REVENUE_TABLE = "gold.daily_revenue"


def top_products(silver: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by purchase revenue per category, breaking ties by lowest product ID."""
    sales = (
        silver.filter(is_event(PURCHASE))
        .groupBy("product_id")
        .agg(F.count("*").alias("sales"))
    )
    totals = (
        join_summary(products, sales, ["product_id"])
        .groupBy("product_id", "category")
        .agg(
            F.min("product_name").alias("product_name"),
            F.sum("sales").alias("purchases"),
            money_total(col("price") * col("sales")).alias("revenue"),
        )
    )
    ranked = top_n_per_group(
        totals, ["category"], [desc("revenue"), "product_id"], count
    )
    return ranked.select(
        "category", "rank_no", "product_id", "product_name", "purchases", "revenue"
    )


def price_at_event_time(
    silver: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Enrich each timestamped event with its product's ``category`` and ``price`` as of the event time.

    Values come from the latest update at or before the event, identified by ``update_id``. If there is none,
    they fall back to ``products``, joined as in Gold. Events whose product is unknown at that time are dropped.
    """
    events = silver.select(
        "event_id", "user_id", "event_type", "event_time", "product_id"
    )
    changes = updates.select(
        "product_id", "updated_at", "update_id", "category", "price"
    )
    events_with_changes = join_as_of(
        events.filter(not_null("product_id", "event_time")),
        changes,
        key="product_id",
        fact_time="event_time",
        change_order=["updated_at", "update_id"],
        name="change",
    )
    baseline = products.select(
        col("product_id").alias("listed_id"),
        struct("category", "price").alias("listing"),
    )
    no_prior_update = col("change").isNull()
    joined = events_with_changes.join(
        baseline, (col("product_id") == col("listed_id")) & no_prior_update, "left"
    )
    return joined.filter(~no_prior_update | col("listed_id").isNotNull()).select(
        *events.columns,
        *[
            when(no_prior_update, col("listing")[name])
            .otherwise(col("change")[name])
            .alias(name)
            for name in ("category", "price")
        ],
        col("change.update_id"),
    )


def daily_revenue(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate purchases, distinct buyers and revenue by event day and category."""
    purchases = silver.filter(is_event(PURCHASE)).filter(not_null("event_time"))
    return (
        join_dimension(purchases, products, "product_id", ["category", "price"])
        .groupBy(utc_day("event_time").alias("event_day"), "category")
        .agg(
            F.count("*").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            money_total("price").alias("revenue"),
        )
    )


def _recompute_affected_days(
    revenue_table: Table, purchases: Table, products: DataFrame
) -> None:
    """Recompute revenue for days with unprocessed purchases, leaving other days unchanged."""
    checkpoint = revenue_table.mark("purchases_version")
    latest = purchases.version().version_no
    if checkpoint == latest:
        return
    new_purchases = (
        None
        if checkpoint is None
        else purchases.read_added(checkpoint, latest, bookkeeping=True)
    )
    if new_purchases is None:
        revenue = daily_revenue(purchases.read(latest), products)
    else:
        recomputed = daily_revenue(
            purchases.read(latest, keys=collect_part_keys(new_purchases, EVENT_DAY)),
            products,
        )
        affected_days = new_purchases.select(
            utc_day("event_time").alias("event_day")
        ).distinct()
        revenue = (
            revenue_table.read()
            .join(affected_days, "event_day", "left_anti")
            .unionByName(recomputed)
        )
    revenue_table.replace(
        revenue,
        operation="merge",
        marks={"purchases_version": latest},
        purchases_version=latest,
    )


def refresh_daily_revenue(
    lake: Lake, raw_events: DataFrame, products: DataFrame
) -> Table:
    """Ingest pending monthly batches, committing the daily revenue table after each one.

    Distinct buyer counts are not additive, so a day with a late-arriving purchase is recomputed from all
    its stored purchases. Redelivered purchases are deduplicated and have no effect.
    """
    purchases = lake.table(PURCHASE_TABLE)
    revenue_table = lake.table(DAILY_REVENUE_TABLE)
    raw_purchases = raw_events.filter(is_event(PURCHASE))
    payload_schema = select_fields(
        get_payload_schema(lake.table(SILVER_TABLE)), "product_id"
    )
    for _ in load_deliveries(purchases, raw_purchases, payload_schema):
        _recompute_affected_days(revenue_table, purchases, products)
    if not purchases.exists():
        add_delivery(purchases, raw_purchases, payload_schema=payload_schema)
    _recompute_affected_days(revenue_table, purchases, products)
    return revenue_table
