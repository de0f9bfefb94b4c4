"""Access to the shop's raw inputs for the built-in queries, each stored as ``<name>.parquet`` in a data folder."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from cartlake import schemas
from cartlake.session import new_work_folder
from cartlake.sources.archive import lay_out
from cartlake.sources.feeds import CATALOG_CSV, EVENT_CSV
from cartlake.sources.portions import split_files_in_half

INPUT_SCHEMAS = {
    "raw_events": schemas.RAW_EVENTS,
    "products": schemas.PRODUCTS,
    "product_updates": schemas.PRODUCT_UPDATES,
    "event_csv_lines": schemas.FILE_LINES,
    "product_csv_lines": schemas.FILE_LINES,
    "event_json_lines": schemas.FILE_LINES,
    "event_log_lines": schemas.FILE_LINES,
    "daily_forecasts": schemas.DAILY_FORECASTS,
}

_HEADERS = {
    "event_csv_lines": EVENT_CSV.header,
    "product_csv_lines": CATALOG_CSV.header,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tracker's raw events: one row per delivered record, with its landing time."""
    return read_input(spark, data_dir, "raw_events")


def land_input(spark: SparkSession, data_dir: str, name: str) -> str:
    """Write an input's archived lines as files in a new landing folder, and return the folder."""
    landing_dir = new_work_folder(spark, "landing")
    lay_out(read_input(spark, data_dir, name), landing_dir, _HEADERS.get(name))
    return landing_dir


def deliver_files(
    spark: SparkSession,
    data_dir: str,
    name: str,
    split_fn: Callable[[DataFrame], list[DataFrame]] = split_files_in_half,
) -> Iterator[str]:
    """Like ``land_input``, but write the batches from ``split_fn`` in turn, yielding the landing folder after each."""
    landing_dir = new_work_folder(spark, "landing")
    for batch_df in split_fn(read_input(spark, data_dir, name)):
        lay_out(batch_df, landing_dir, _HEADERS.get(name))
        yield landing_dir
