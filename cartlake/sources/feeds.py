"""Formats and readers for the shop's four feeds: event CSV, catalog CSV, app JSON and tracker logs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cartlake.functions.times import to_event_time
from cartlake.operators.rows import flatten_struct
from cartlake.schemas import BRONZE_EVENTS, JSON_EVENTS, LOG_EVENTS, PRODUCTS
from cartlake.sources.files import (
    Paths,
    Quoting,
    Reader,
    read_csv,
    read_json,
    read_logs,
)

# Metadata columns for line-based feeds: the source file, the raw line, and whether it parsed as a record.
LINE_COLUMNS = ["file_name", "line_text", "is_record"]


@dataclass(frozen=True)
class CsvFeed:
    """A feed of CSV files with a header."""

    name: str
    schema: StructType
    separator: str

    @property
    def header(self) -> str:
        """The expected header line of the feed's files."""
        return self.separator.join(self.schema.names)

    def read(
        self,
        reader: Reader,
        path: Paths,
        quoting: Quoting = "raw",
        **options: Column | bool
    ) -> DataFrame:
        """Read the feed as one row per data line; see ``read_csv``."""
        return read_csv(reader, path, self.schema, self.separator, quoting, **options)


EVENT_CSV = CsvFeed("events", BRONZE_EVENTS, ";")
CATALOG_CSV = CsvFeed("products", PRODUCTS, ",")


def _flatten_records(lines: DataFrame) -> DataFrame:
    return flatten_struct(
        lines.withColumn("is_record", col("record").isNotNull()), "record"
    )


def read_app_lines(reader: Reader, path: Paths) -> DataFrame:
    """Read the app's JSON lines into Silver's 17 typed columns plus the ``LINE_COLUMNS``."""
    lines = flatten_struct(
        _flatten_records(read_json(reader, path, JSON_EVENTS)), "payload"
    )
    return lines.withColumn("event_time", to_event_time(col("event_time")))


def read_tracker_lines(reader: Reader, path: Paths) -> DataFrame:
    """Read the tracker's log lines into five typed columns plus the ``LINE_COLUMNS``."""
    return _flatten_records(read_logs(reader, path, LOG_EVENTS))


def select_valid_records(lines: DataFrame) -> DataFrame:
    """Return only the typed columns of the lines that parsed as records."""
    return lines.filter("is_record").drop(*LINE_COLUMNS)
