"""Silver layer: typed, deduplicated event records.

A record is a Bronze row with its timestamp parsed and its payload's CSV quoting removed. Records are deduplicated
before the payload is parsed, so the build needs one shuffle and parses each record once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    octet_length,
    sha2,
    unhex,
    unix_micros,
)
from pyspark.sql.types import StructType

from cartlake.functions.json_text import parse_payload
from cartlake.functions.quoting import clean_payload
from cartlake.functions.times import DAY, OnError, time_slot, to_event_time
from cartlake.operators.rows import compute_once, deduplicate, flatten_struct
from cartlake.schemas import BRONZE_EVENTS, PAYLOAD, json_keys
from cartlake.sources.files import Quoting, check_quoting
from cartlake.tables import SchemaMismatchError, Table
from cartlake.tables.table import Marks

SILVER_TABLE = "silver.silver_events"

# Deduplication key: records are duplicates if all of these columns match (null-safe).
RECORD_COLUMNS = BRONZE_EVENTS.names

# Metadata columns used to detect duplicates in later batches. Days are counted from the Unix epoch.
RECORD_KEY = "_record_key"
EVENT_DAY = "_event_day"
FIRST_LANDED_AT = "_first_landed_at"


def clean_records(
    bronze: DataFrame, quoting: Quoting = "raw", on_error: OnError = "null"
) -> DataFrame:
    """Parse ``event_time`` and clean ``payload``, keeping all rows and any other columns.

    ``quoting`` must match the mode Bronze was read with: "rfc4180" payloads are already unquoted.
    """
    check_quoting(quoting)
    payload = F.col("payload")
    return bronze.withColumns(
        {
            "event_time": to_event_time(F.col("event_time"), on_error),
            "payload": clean_payload(payload) if quoting == "raw" else payload,
        }
    )


def deduplicate_records(
    bronze: DataFrame, quoting: Quoting = "raw", on_error: OnError = "null"
) -> DataFrame:
    """Clean and deduplicate Bronze rows. Rows with the same event id but different payload strings stay distinct."""
    return deduplicate(clean_records(bronze.select(RECORD_COLUMNS), quoting, on_error))


def get_first_arrivals(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate raw events, keeping the earliest ``landed_at`` for each record."""
    return deduplicate(
        clean_records(raw.select(*RECORD_COLUMNS, "landed_at")), earliest="landed_at"
    )


def record_key() -> Column:
    """Return the SHA-256 hash of a cleaned record. Field lengths are prepended so the concatenation is unambiguous."""
    string_cols = [F.col(name) for name in RECORD_COLUMNS if name != "event_time"]
    lengths = [coalesce(octet_length(col), lit(-1)) for col in string_cols]
    return unhex(
        sha2(concat_ws("|", *lengths, *string_cols, unix_micros("event_time")), 256)
    )


def with_metadata_columns(records: DataFrame) -> DataFrame:
    """Add Silver's metadata columns to cleaned records. The landing time is null for records loaded from files."""
    landed_at = (
        F.col("landed_at")
        if "landed_at" in records.columns
        else lit(None).cast("timestamp")
    )
    metadata_cols = {
        FIRST_LANDED_AT: landed_at,
        EVENT_DAY: time_slot("event_time", DAY),
        RECORD_KEY: record_key(),
    }
    return records.withColumns(metadata_cols).drop("landed_at")


def build_payload_schema_mark(schema: StructType) -> Marks:
    """Build the table metadata entry that records the schema used to parse payloads."""
    return {"payload": schema.jsonValue()}


def get_payload_schema(silver: Table) -> StructType:
    """Return the payload schema of the table's last load, including its JSON keys. Defaults to ``PAYLOAD``."""
    return StructType.fromJson(silver.mark("payload", PAYLOAD.jsonValue()))


def resolve_payload_schema(
    silver: Table, declared_schema: StructType | None = None
) -> StructType:
    """Return the payload schema for an append: ``declared_schema`` if given, otherwise the table's stored schema.

    JSON keys that differ from the table's are rejected, since they would silently fill its columns with nulls. Only
    a full overwrite may change them.
    """
    stored_schema = get_payload_schema(silver)
    if (
        declared_schema
        and silver.mark("payload")
        and json_keys(declared_schema) != json_keys(stored_schema)
    ):
        expected_keys, actual_keys = (
            list(json_keys(schema).values())
            for schema in (stored_schema, declared_schema)
        )
        raise SchemaMismatchError(
            f"{silver.name} is loaded with the payload keys {expected_keys}, not {actual_keys}"
        )
    return declared_schema or stored_schema


def with_parsed_payload(
    records: DataFrame, schema: StructType = PAYLOAD, output_col: str = "payload"
) -> DataFrame:
    """Parse the cleaned ``payload`` into a struct column, which is null unless the payload is a JSON object."""
    return compute_once(records, output_col, parse_payload(F.col("payload"), schema))


def flatten_payload(records: DataFrame, schema: StructType = PAYLOAD) -> DataFrame:
    """Flatten the cleaned ``payload`` into typed columns. Rows with malformed payloads are kept, with null fields."""
    return flatten_struct(with_parsed_payload(records, schema), "payload")


def build_silver(
    bronze: DataFrame,
    payload_schema: StructType = PAYLOAD,
    quoting: Quoting = "raw",
    on_error: OnError = "null",
) -> DataFrame:
    """Build Silver rows with ``event_id``, ``user_id``, ``event_type``, ``event_time`` and the payload fields."""
    return flatten_payload(
        deduplicate_records(bronze, quoting, on_error), payload_schema
    )
