"""Entry points for running the analytics reports against a data directory.

For reports that scan Silver more than once, the required columns are materialized first, as they would be in a lake.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.analytics import funnels, revenue, shoppers, sketches
from cartlake.functions.measures import is_event
from cartlake.operators.profile import mean_by_calendar_period, exact_profile, profile
from cartlake.operators.rows import preview
from cartlake.plans.queries import gold_rows, silver_rows
from cartlake.plans.silver import clean_records, flatten_payload
from cartlake.schemas import NUMERIC_ATTRIBUTES, PAYLOAD, VIEW, select_fields
from cartlake.session import materialize
from cartlake.session import materialize
from cartlake.sources.inputs import (
    INPUT_SCHEMAS,
    input_path,
    read_input,
    read_raw_events,
)
from cartlake.tables import Lake


def _read_events_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw events and parse the event time and product ID, without deduplicating."""
    return flatten_payload(
        clean_records(read_raw_events(spark, data_dir)),
        select_fields(PAYLOAD, "product_id"),
    )


def register_forecast_table(spark: SparkSession, data_dir: str) -> str:
    """Register the forecasts in the catalog without copying the data, and return the qualified table name."""
    lake = Lake.scratch(spark, in_catalog=True)
    name = "daily_forecasts"
    return lake.attach(
        f"bronze.{name}", input_path(data_dir, name), INPUT_SCHEMAS[name]
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecast table by its qualified name and return up to 100 arbitrary rows."""
    return preview(spark.read.table(register_forecast_table(spark, data_dir)))


def forecast_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and approximate quartiles for the forecast columns."""
    return profile(read_input(spark, data_dir, "daily_forecasts"))


def forecast_calendar_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean maximum temperature by weekday, then by month, in calendar order."""
    forecasts = read_input(spark, data_dir, "daily_forecasts")
    means = mean_by_calendar_period(
        forecasts, "forecast_date", "temp_max_f", "weekday", "month"
    )
    return means.withColumnsRenamed(
        {"row_count": "forecast_count", "mean_value": "mean_temp_max_f"}
    )


def gold_profile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics and quartiles of Gold's numeric columns for reproducible model input checks."""
    return exact_profile(
        gold_rows(spark, data_dir, ["product_id", *NUMERIC_ATTRIBUTES])
    )


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, cart adds, purchases, distinct users per step and revenue for each category."""
    return funnels.category_funnel(gold_rows(spark, data_dir, ["product_id"]))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users in each product's ordered view, cart, purchase funnel. Duplicates don't affect the result."""
    return funnels.ordered_funnel(
        materialize(
            funnels.filter_funnel_events(_read_events_with_duplicates(spark, data_dir))
        )
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that a user added to the cart but didn't purchase within a day."""
    funnel_events = funnels.filter_funnel_events(
        silver_rows(spark, data_dir, ["product_id"])
    )
    return funnels.abandoned_carts(materialize(funnel_events.filter(~is_event(VIEW))))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout and compute session metrics."""
    return shoppers.user_sessions(
        materialize(silver_rows(spark, data_dir, ["product_id"]).drop("event_id"))
    )


def double_click_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate double clicks in Silver: actions repeated within two seconds under a different event ID."""
    return shoppers.drop_double_clicks(materialize(silver_rows(spark, data_dir)))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with activity, latest demographics, purchases and spend."""
    silver = silver_rows(spark, data_dir, ["product_id", *shoppers.DEMOGRAPHICS])
    return shoppers.user_profiles(silver, read_input(spark, data_dir, "products"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by purchase revenue in each category."""
    return revenue.top_products(
        silver_rows(spark, data_dir, ["product_id"]),
        read_input(spark, data_dir, "products"),
    )


def price_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its product's category and price as of the event time."""
    catalog_inputs = (
        read_input(spark, data_dir, name) for name in ("products", "product_updates")
    )
    return revenue.price_at_event_time(
        materialize(silver_rows(spark, data_dir, ["product_id"])), *catalog_inputs
    )


def daily_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly batches, including late-arriving purchases, and return the stored daily revenue per category."""
    inputs = (read_input(spark, data_dir, name) for name in ("raw_events", "products"))
    return revenue.refresh_daily_revenue(Lake.scratch(spark), *inputs).read()


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and product counts per day, per month and overall."""
    return sketches.active_users(silver_rows(spark, data_dir, ["product_id"]))


def click_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and approximate percentiles of click time per category and event type."""
    return sketches.click_time_quantiles(
        gold_rows(spark, data_dir, ["product_id", "click_seconds"])
    )


def dominant_ids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user and product IDs that appear in roughly 1% or more of raw rows, such as kiosks and best sellers."""
    return sketches.find_heavy_hitters(_read_events_with_duplicates(spark, data_dir))
