"""Incremental loads for an untrusted feed: each delivery is validated before it reaches Silver and Gold.

The feed's payload keys are declared once, with the first delivery. Silver persists them for later loads, streams and
reports, and a load that declares different keys is rejected before anything is written.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, struct
from pyspark.sql.types import StructType

from cartlake.operators.rows import not_null
from cartlake.plans.gold import update_gold
from cartlake.plans.incremental import add_delivery, iter_deliveries
from cartlake.plans.silver import (
    RECORD_COLUMNS,
    SILVER_TABLE,
    get_payload_schema,
    resolve_payload_schema,
)
from cartlake.quality.gates import QUARANTINE_TABLE, validate_records
from cartlake.quality.payloads import compute_field_quality
from cartlake.schemas import json_keys
from cartlake.session import materialize
from cartlake.tables import Lake, Table
from cartlake.tables.table import Marks

FIELD_QUALITY_TABLE = "silver.field_quality"


def _append_to_quarantine(
    quarantine: Table, invalid_df: DataFrame, marks: Marks
) -> None:
    """Append invalid rows, skipping those already quarantined unless the marks show that the delivery is new."""
    is_new = any(
        quarantine.mark(name) is None or quarantine.mark(name) < value
        for name, value in marks.items()
    )
    if is_new or not quarantine.exists():
        quarantine.append(invalid_df.hint("rebalance"), marks=marks, **marks)
    elif (
        new_rows := quarantine.stage(
            invalid_df.exceptAll(quarantine.read().select(invalid_df.columns))
        )
    ).row_count:
        quarantine.append(new_rows, **marks)
    quarantine.compact_small_parts()


def load_validated_delivery(
    lake: Lake,
    delivery: DataFrame,
    marks: Marks | None = None,
    payload_schema: StructType | None = None,
) -> int:
    """Quarantine a delivery's invalid rows, append its new valid records to Silver, and return the number added.

    ``marks`` must increase from one delivery to the next. The load is idempotent: replaying a delivery creates no
    duplicates, even after a failure between the two writes.
    """
    silver = lake.table(SILVER_TABLE)
    schema = resolve_payload_schema(silver, payload_schema)
    raw = delivery.select(*RECORD_COLUMNS, "landed_at", struct("*").alias("as_landed"))
    validated_df = materialize(validate_records(raw, schema))
    quarantine_row = col("as_landed").withField("reason", col("reason")).alias("row")
    invalid_df = (
        validated_df.filter(not_null("reason")).select(quarantine_row).select("row.*")
    )
    _append_to_quarantine(lake.table(QUARANTINE_TABLE), invalid_df, marks or {})
    return add_delivery(
        silver,
        validated_df.filter("reason IS NULL").drop("reason", "as_landed"),
        marks,
        schema,
    )


def catch_up_with_validation(
    lake: Lake, raw: DataFrame, payload_schema: StructType | None = None
) -> Table:
    """Validate and load the pending monthly deliveries of raw events, then update and return Gold."""
    silver = lake.table(SILVER_TABLE)
    schema = resolve_payload_schema(silver, payload_schema)
    for month, delivery in iter_deliveries(raw, since=silver.mark("delivery")):
        # Rebalance because a month often spans only a few input files, which would limit parsing parallelism.
        load_validated_delivery(
            lake, delivery.hint("rebalance", "event_id"), {"delivery": month}, schema
        )
    if not silver.exists():
        load_validated_delivery(lake, raw, payload_schema=schema)
    return update_gold(lake)


def store_field_quality(lake: Lake, raw: DataFrame) -> Table:
    """Store the ``compute_field_quality`` result for Silver's payload schema, with each field's ``json_key``."""
    schema = get_payload_schema(lake.table(SILVER_TABLE))
    table = lake.table(FIELD_QUALITY_TABLE)
    keys = json_keys(schema)
    json_key = map_from_arrays(lit(list(keys)), lit(list(keys.values())))[
        col("field_name")
    ]
    table.replace(
        compute_field_quality(raw, schema).withColumn("json_key", json_key), keys=keys
    )
    return table
