"""Entry points that run the medallion layer jobs on a data directory. Each uses its own scratch lake."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartlake.operators.rows import deduplicate
from cartlake.plans import bronze
from cartlake.plans.bronze import BRONZE_TABLE, PRODUCT_TABLE
from cartlake.plans.gold import (
    DETAILS_TABLE,
    GOLD_TABLE,
    build_event_details,
    build_gold,
    rebuild_gold,
    update_gold,
)
from cartlake.plans.incremental import catch_up_silver
from cartlake.plans.refresh import refresh_layers
from cartlake.plans.silver import FIRST_LANDED_AT, SILVER_TABLE, build_silver
from cartlake.schemas import PAYLOAD, PURCHASE, SILVER_COLUMNS, select_fields
from cartlake.session import run_concurrently
from cartlake.sources.inputs import (
    deliver_files,
    land_input,
    read_input,
    read_raw_events,
)
from cartlake.tables import Lake

BUYER_VALUE_SQL = """
WITH purchases AS (
    SELECT event.user_id, event.traffic_source, product.category, product.price
    FROM IDENTIFIER(:events) AS event
    JOIN IDENTIFIER(:products) AS product USING (product_id)
    WHERE event.event_type = :purchase AND event.user_id IS NOT NULL
),
buyers AS (
    SELECT category, traffic_source, user_id, count(*) AS purchases, sum(price) AS spend
    FROM purchases
    GROUP BY category, traffic_source, user_id
)
SELECT
    category,
    traffic_source,
    count(*) AS buyers,
    count_if(purchases > 1) AS repeat_buyers,
    CAST(coalesce(sum(spend), 0) AS DECIMAL(28, 2)) AS revenue
FROM buyers
GROUP BY category, traffic_source
"""


def silver_rows(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = PAYLOAD.names
) -> DataFrame:
    """Build Silver rows from the raw events with only the requested payload fields. Nothing is written."""
    return build_silver(
        read_raw_events(spark, data_dir), select_fields(PAYLOAD, *fields)
    )


def gold_rows(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = PAYLOAD.names
) -> DataFrame:
    """Build Gold rows from the raw events without writing them. ``fields`` must include ``product_id``."""
    return build_gold(
        silver_rows(spark, data_dir, fields), read_input(spark, data_dir, "products")
    )


def build_lake_with_silver(
    spark: SparkSession, data_dir: str, *, in_catalog: bool = False
) -> Lake:
    """Create a scratch lake with the product table and a Silver table built from the raw events."""
    lake = Lake.scratch(spark, in_catalog=in_catalog)
    run_concurrently(
        spark,
        lambda: lake.table(SILVER_TABLE).replace(
            silver_rows(spark, data_dir), source="raw_events"
        ),
        lambda: lake.table(PRODUCT_TABLE).replace(
            read_input(spark, data_dir, "products"), source="products"
        ),
    )
    return lake


def land_csv_files(spark: SparkSession, data_dir: str) -> list[str]:
    """Write the event and product catalog CSV files to new landing folders and return the folder paths."""
    feeds = ("event_csv_lines", "product_csv_lines")
    return run_concurrently(
        spark, *[partial(land_input, spark, data_dir, feed) for feed in feeds]
    )


def build_refreshed_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake registered in the Spark catalog and fully refresh it from the event and product files."""
    lake = Lake.scratch(spark, in_catalog=True)
    refresh_layers(lake, *land_csv_files(spark, data_dir))
    return lake


def bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event CSV files into Bronze as five string columns, keeping malformed values and duplicates."""
    return bronze.build_bronze(
        Lake.scratch(spark), land_input(spark, data_dir, "event_csv_lines")
    ).read()


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product table from the catalog CSV files. Unparseable prices become null."""
    return bronze.build_products(
        Lake.scratch(spark), land_input(spark, data_dir, "product_csv_lines")
    ).read()


def json_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the app's JSON Lines files into a flat, typed table. Lines that aren't JSON objects are quarantined."""
    return bronze.load_app_events(
        Lake.scratch(spark), land_input(spark, data_dir, "event_json_lines")
    ).read()


def log_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tracker's log files into a typed table. Lines that don't parse as records are quarantined."""
    return bronze.load_tracker_events(
        Lake.scratch(spark), land_input(spark, data_dir, "event_log_lines")
    ).read()


def bronze_append_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event files in two batches and return the run that loaded each file and its Bronze row count.

    The load runs after each batch and once more with no new files.
    """
    lake = Lake.scratch(spark)
    for folder in deliver_files(spark, data_dir, "event_csv_lines"):
        bronze.append_new_files(lake, folder)
    bronze.append_new_files(lake, folder)
    return bronze.loaded_files(lake)


def bronze_rewrite_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Bronze in place, keeping the earliest ``landed_at`` among exact duplicates."""
    table = Lake.scratch(spark).table(BRONZE_TABLE)
    table.replace(read_input(spark, data_dir, "raw_events"), source="raw_events")
    table.replace(
        deduplicate(table.read(), earliest="landed_at"),
        reason="drop redelivered records",
    )
    return table.read()


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver from the raw events: parse timestamps, clean payloads, deduplicate and flatten payload fields."""
    table = Lake.scratch(spark).table(SILVER_TABLE)
    table.replace(silver_rows(spark, data_dir), source="raw_events")
    return table.read()


def standard_quoting_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the event files using RFC 4180 quoting, which preserves payloads containing semicolons."""
    lake = Lake.scratch(spark)
    bronze_table = bronze.build_bronze(
        lake, land_input(spark, data_dir, "event_csv_lines"), quoting="rfc4180"
    )
    table = lake.table(SILVER_TABLE)
    table.replace(
        build_silver(bronze_table.read(), quoting="rfc4180"),
        source=bronze_table.name,
        quoting="rfc4180",
    )
    return table.read()


def silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver incrementally, one version per landing month, and return it with ``first_landed_at``.

    The job runs twice. The second run resumes from the stored watermark and finds nothing new in the last month.
    """
    table = Lake.scratch(spark).table(SILVER_TABLE)
    raw = read_input(spark, data_dir, "raw_events")
    catch_up_silver(table, raw)
    catch_up_silver(table, raw)
    return table.read(bookkeeping=True).select(
        *SILVER_COLUMNS, col(FIRST_LANDED_AT).alias("first_landed_at")
    )


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Silver's weekly appends and return its rows, file counts before and after, and Gold's version count.

    The incremental jobs rerun after compaction. Gold is still up to date, and reprocessing the last week adds no rows.
    """
    lake = Lake.scratch(spark)
    raw = read_raw_events(spark, data_dir)
    silver = lake.table(SILVER_TABLE)
    lake.table(PRODUCT_TABLE).replace(
        read_input(spark, data_dir, "products"), source="products"
    )
    catch_up_silver(silver, raw, period="week")
    rebuild_gold(lake)
    compacted_version = silver.compact().version_no
    gold = update_gold(lake)
    catch_up_silver(silver, raw, period="week")
    metrics = {
        "files_before": silver.file_count(compacted_version - 1),
        "files_after": silver.file_count(compacted_version),
        "gold_versions": gold.version_count(),
    }
    return silver.read().withColumns(
        {name: lit(value).cast("bigint") for name, value in metrics.items()}
    )


def gold_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return Gold: cleaned events enriched with product category and price."""
    return rebuild_gold(build_lake_with_silver(spark, data_dir)).read()


def gold_event_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Gold table with ids, timestamps and product names. Unmatched events are flagged rather than dropped."""
    table = Lake.scratch(spark).table(DETAILS_TABLE)
    table.replace(
        build_event_details(
            silver_rows(spark, data_dir), read_input(spark, data_dir, "products")
        )
    )
    return table.read()


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of all three layers from the landed event and catalog files, and return Gold."""
    return build_refreshed_lake(spark, data_dir).table(GOLD_TABLE).read()


def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns and types of every table written by a refresh."""
    return build_refreshed_lake(spark, data_dir).describe()


def sql_over_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers, repeat buyers and revenue by category and traffic source in SQL, and write the result."""
    lake = build_lake_with_silver(spark, data_dir, in_catalog=True)
    inputs = {"events": lake.table(SILVER_TABLE), "products": lake.table(PRODUCT_TABLE)}
    table = lake.table("gold.buyer_value")
    table.replace(
        lake.sql(BUYER_VALUE_SQL, purchase=PURCHASE, **inputs), sql=BUYER_VALUE_SQL
    )
    return table.read()
