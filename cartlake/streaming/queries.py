"""Backfill the streaming jobs from a data folder.

The input is written to a landing folder in batches. After each batch, the stream starts, processes the available data
and stops, so every subsequent batch is handled by a restart from the checkpoint.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartlake.catalog.queries import reset_product_table
from cartlake.catalog.updates import UPDATE_ID
from cartlake.operators.rows import union_all
from cartlake.plans.bronze import BRONZE_TABLE, FILE_URI
from cartlake.plans.gold import GOLD_TABLE
from cartlake.plans.refresh import catch_up_layers, refresh_layers
from cartlake.plans.silver import SILVER_TABLE
from cartlake.schemas import PRODUCTS
from cartlake.session import new_work_folder
from cartlake.sources.files import source_file
from cartlake.sources.inputs import deliver_files, land_input, read_input
from cartlake.sources.portions import split_files_round_robin, split_by_range
from cartlake.streaming import layers, live
from cartlake.streaming.sink import await_streams, read_parquet_stream
from cartlake.tables import Lake

MIN_FILE_ROWS = 10_000


def deliver_rows(df: DataFrame, order_col: str) -> Iterator[DataFrame]:
    """Write rows to a new landing folder in ordered batches, yielding a stream over the folder after each."""
    landing_dir = new_work_folder(df.sparkSession, "landing")
    batches = split_by_range(df, order_col)
    # Aim for one file per core so the stream can use every core, even if a single task wrote the batch.
    rows_per_file = df.count() // (
        len(batches) * df.sparkSession.sparkContext.defaultParallelism
    )
    for batch_df in batches:
        batch_df.write.option(
            "maxRecordsPerFile", max(rows_per_file, MIN_FILE_ROWS)
        ).mode("append").parquet(landing_dir)
        yield read_parquet_stream(df.sparkSession, landing_dir, df.schema)


def _deliver_raw_events(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return deliver_rows(read_input(spark, data_dir, "raw_events"), "landed_at")


def stream_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every event file into Bronze exactly once, and return Bronze with each row's ``file_name``."""
    lake = Lake.scratch(spark)
    for landing_dir in deliver_files(spark, data_dir, "event_csv_lines"):
        await_streams(layers.start_bronze_stream(lake, landing_dir))
    return (
        lake.table(BRONZE_TABLE)
        .read(bookkeeping=True)
        .withColumn("file_name", source_file(FILE_URI))
        .drop(FILE_URI)
    )


def medallion_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, an incremental load and a stream on one lake, and return the Gold snapshot per ``run_no``.

    Each run finds another third of the event files in the landing folder, and relies only on state stored in the lake.
    """
    lake = Lake.scratch(spark)
    catalog_dir = land_input(spark, data_dir, "product_csv_lines")
    runs = [
        lambda landing_dir: refresh_layers(lake, landing_dir, catalog_dir),
        lambda landing_dir: catch_up_layers(lake, landing_dir),
        lambda landing_dir: await_streams(
            layers.start_layers_from_files(lake, landing_dir)
        ),
    ]
    gold, versions = lake.table(GOLD_TABLE), []
    for run, landing_dir in zip(
        runs,
        deliver_files(spark, data_dir, "event_csv_lines", split_files_round_robin),
        strict=True,
    ):
        run(landing_dir)
        versions.append(gold.version().version_no)
    # A rerun finds no new files, so it must leave the current version unchanged.
    versions[-1] = catch_up_layers(lake, landing_dir).version().version_no
    run_versions = enumerate(versions, start=1)
    return union_all(
        gold.read(version).select(lit(run_no).alias("run_no"), "*")
        for run_no, version in run_versions
    )


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return Silver from a stream of raw events. The rows match a full build."""
    lake = Lake.scratch(spark)
    for raw_df in _deliver_raw_events(spark, data_dir):
        await_streams(layers.start_silver_stream(lake, raw_df))
    return lake.table(SILVER_TABLE).read()


def stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return Gold from a stream of raw events. The rows match a full build."""
    lake = Lake.scratch(spark)
    reset_product_table(lake, data_dir)
    for raw_df in _deliver_raw_events(spark, data_dir):
        await_streams(layers.start_silver_and_gold_stream(lake, raw_df))
    return lake.table(GOLD_TABLE).read()


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of catalog changes, and return the product table with the ``update_id`` that wrote each row."""
    lake = Lake.scratch(spark)
    products = reset_product_table(lake, data_dir)
    for updates_df in deliver_rows(
        read_input(spark, data_dir, "product_updates"), "update_id"
    ):
        await_streams(layers.start_product_merge(lake, updates_df))
    return products.read(bookkeeping=True).select(
        *PRODUCTS.names, col(UPDATE_ID).alias("update_id")
    )


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts and revenue per hour and category, for events that landed within a day of their event time."""
    lake = Lake.scratch(spark)
    reset_product_table(lake, data_dir)
    for raw_df in _deliver_raw_events(spark, data_dir):
        await_streams(
            live.start_hourly_funnel(lake, raw_df),
            live.start_untimely_events(lake, raw_df),
        )
    return lake.table(live.HOURLY_FUNNEL_TABLE).read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions, extended and merged as events arrive out of order."""
    lake = Lake.scratch(spark)
    for raw_df in _deliver_raw_events(spark, data_dir):
        await_streams(live.start_sessions(lake, raw_df))
    return lake.table(live.SESSIONS_TABLE).read()


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed health metrics per landing hour: invalid timestamps, malformed payloads and unknown products."""
    lake = Lake.scratch(spark)
    reset_product_table(lake, data_dir)
    for raw_df in _deliver_raw_events(spark, data_dir):
        await_streams(live.start_load_monitor(lake, raw_df))
    return lake.table(live.HEALTH_TABLE).read()
