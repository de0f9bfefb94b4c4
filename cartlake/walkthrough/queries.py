"""Standalone queries that run individual pipeline steps against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, trim

from cartlake.analytics.queries import register_forecast_table
from cartlake.catalog.queries import reset_product_table
from cartlake.functions import quoting
from cartlake.functions.times import (
    PERIOD_NAMES,
    calendar_part,
    period_name,
    to_event_time,
)
from cartlake.operators import profile, rows
from cartlake.operators.joins import join_dimension
from cartlake.operators.merge import latest_per_key
from cartlake.plans.bronze import build_products
from cartlake.plans.queries import gold_rows, build_refreshed_lake, silver_rows
from cartlake.plans.silver import (
    clean_records,
    deduplicate_records,
    with_parsed_payload,
)
from cartlake.propensity.dataset import build_training_set
from cartlake.schemas import JSON_EVENTS, PRODUCTS
from cartlake.sources.feeds import CATALOG_CSV, EVENT_CSV, read_tracker_lines
from cartlake.sources.files import read_json
from cartlake.sources.inputs import land_input, read_input
from cartlake.tables import Lake, Table

RAINY_DAYS_SQL = """
WITH days AS (
    SELECT location_code, forecast_date, max(rain_in) AS rain_in
    FROM IDENTIFIER(:forecasts)
    WHERE forecast_date IS NOT NULL
    GROUP BY location_code, forecast_date
),
places AS (
    SELECT location_code, count(*) AS days, count_if(rain_in >= :inches) AS rainy_days
    FROM days
    GROUP BY location_code
)
SELECT location_code, days, rainy_days, rainy_days / days AS rainy_share FROM places
"""


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_events")


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "daily_forecasts")


def _load_and_replace_products(spark: SparkSession, data_dir: str) -> Table:
    lake = Lake.scratch(spark)
    reset_product_table(lake, data_dir)
    return build_products(lake, land_input(spark, data_dir, "product_csv_lines"))


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comma-delimited catalog files with an explicit schema, parsing the price as a decimal."""
    return CATALOG_CSV.read(
        spark.read, land_input(spark, data_dir, "product_csv_lines")
    )


def csv_scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the semicolon-delimited event files as strings, preserving the payload's CSV quoting."""
    return EVENT_CSV.read(spark.read, land_input(spark, data_dir, "event_csv_lines"))


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank line of the app's JSON files into an ``is_record`` flag and top-level string fields."""
    lines = read_json(
        spark.read, land_input(spark, data_dir, "event_json_lines"), JSON_EVENTS
    )
    return lines.select(
        "file_name", col("record").isNotNull().alias("is_record"), "record.*"
    ).drop("payload")


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-blank tracker log line with its parsed, typed fields."""
    return read_tracker_lines(
        spark.read, land_input(spark, data_dir, "event_log_lines")
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full product table by its qualified catalog name."""
    return spark.read.table(
        reset_product_table(Lake.scratch(spark, in_catalog=True), data_dir).sql_name
    )


def layer_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables in each layer's namespace after a refresh, with row counts queried through the catalog."""
    return rows.union_all(
        spark.read.table(table.sql_name).agg(
            lit(table.name.split(".")[0]).alias("layer"),
            lit(table.name.split(".")[1]).alias("table_name"),
            count("*").alias("row_count"),
        )
        for table in build_refreshed_lake(spark, data_dir).tables()
    )


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product table from the catalog files and return its column names and types."""
    return build_products(
        Lake.scratch(spark), land_input(spark, data_dir, "product_csv_lines")
    ).describe()


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully overwrite the product table with the catalog export and return the result."""
    return _load_and_replace_products(spark, data_dir).read()


def read_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time travel to version 0 of the product table after overwriting it with the catalog export."""
    return _load_and_replace_products(spark, data_dir).read(0)


def replace_from_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the product table with its own deduplicated rows and return the result."""
    table = reset_product_table(Lake.scratch(spark), data_dir)
    table.replace(rows.deduplicate(table.read()), source=table.name)
    return table.read()


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last received update for each product ID and return the product table."""
    table = reset_product_table(Lake.scratch(spark), data_dir)
    updates = read_input(spark, data_dir, "product_updates")
    latest_updates = latest_per_key(
        updates.filter(rows.not_null("product_id")), ["product_id"], ["update_id"]
    )
    table.upsert(latest_updates.select(PRODUCTS.names), ["product_id"])
    return table.read()


def sql_cte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rainy days per location using chained CTEs and a parameterized table name."""
    return spark.sql(
        RAINY_DAYS_SQL,
        {"forecasts": register_forecast_table(spark, data_dir), "inches": 0.1},
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project three product columns into a price list. The fourth column is pruned from the scan."""
    products = read_input(spark, data_dir, "products")
    return products.select("category", "product_id", col("price").alias("list_price"))


def literal_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the product price with a literal, which also changes the column type to integer."""
    return read_input(spark, data_dir, "products").withColumn("price", lit(0))


def cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw time string and its parsed timestamp."""
    raw_time = col("event_time")
    return _read_raw_events(spark, data_dir).select(
        "event_id", raw_time, to_event_time(raw_time).alias("parsed_time")
    )


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim spaces, but not tabs, from each raw payload (first cleaning step)."""
    return _read_raw_events(spark, data_dir).select(
        "event_id", trim("payload").alias("payload")
    )


def strip_outer_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the enclosing quotes from each trimmed payload (second cleaning step)."""
    return trim_text(spark, data_dir).withColumn(
        "payload", quoting.strip_outer_quotes(col("payload"))
    )


def collapse_doubled_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unescape the doubled quotes in each payload (final cleaning step)."""
    return strip_outer_quotes(spark, data_dir).withColumn(
        "payload", quoting.collapse_quotes(col("payload"))
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated Silver records before payload parsing."""
    return deduplicate_records(_read_raw_events(spark, data_dir))


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw payload into typed fields and flag whether it is a JSON object."""
    parsed = with_parsed_payload(collapse_doubled_quotes(spark, data_dir))
    return parsed.select(
        "event_id", col("payload").isNotNull().alias("is_object"), "payload.*"
    )


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the parsed payload into top-level columns for every raw row, including duplicates."""
    return rows.flatten_struct(
        with_parsed_payload(clean_records(_read_raw_events(spark, data_dir))), "payload"
    )


def dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Silver events to products on ``product_id``, returning one row per match with all product columns."""
    events = silver_rows(spark, data_dir, ["product_id"])
    products = read_input(spark, data_dir, "products")
    return join_dimension(
        events, products, "product_id", ["product_name", "category", "price"]
    )


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and quartiles for the numeric forecast columns."""
    return profile.exact_profile(_read_forecasts(spark, data_dir))


def preview_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the 100 most expensive products. Each task keeps only its local top 100."""
    products = read_input(spark, data_dir, "products")
    return rows.preview(
        products, order_by=[desc("price"), "product_id", "product_name", "category"]
    )


def extract_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each forecast's weekday and month as both numbers and names."""
    numbers = {
        f"{period}_no": calendar_part("forecast_date", period)
        for period in PERIOD_NAMES
    }
    names = {
        f"{period}_name": period_name(numbers[f"{period}_no"], period)
        for period in PERIOD_NAMES
    }
    return (
        _read_forecasts(spark, data_dir)
        .select("location_code", "forecast_date")
        .withColumns(numbers | names)
    )


def mean_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean maximum temperature per weekday, ordered from Monday."""
    return profile.mean_by_calendar_period(
        _read_forecasts(spark, data_dir), "forecast_date", "temp_max_f", "weekday"
    )


def mean_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean maximum temperature per month, ordered from January."""
    return profile.mean_by_calendar_period(
        _read_forecasts(spark, data_dir), "forecast_date", "temp_max_f", "month"
    )


def mean_rainfall_by_month_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rainfall per month and then per weekday, in calendar rather than alphabetical order."""
    return profile.mean_by_calendar_period(
        _read_forecasts(spark, data_dir), "forecast_date", "rain_in", "month", "weekday"
    )
