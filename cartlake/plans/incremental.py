"""Load Silver incrementally, one delivery (batch) at a time, removing duplicates however late they arrive.

Silver doesn't store the payload text that distinguishes records, so each row has a SHA-256 hash of its
record in a metadata column. Deliveries are deduplicated against these hashes only. Duplicates share the
same event time, so Silver is partitioned by event day and only the partitions a delivery touches are read.
Records for a partition that doesn't exist yet skip the lookup entirely.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from cartlake.functions.quoting import clean_payload, csv_quote
from cartlake.functions.times import midnight, to_event_time, utc_day
from cartlake.operators.rows import deduplicate
from cartlake.plans.silver import (
    EVENT_DAY,
    FIRST_LANDED_AT,
    RECORD_COLUMNS,
    RECORD_KEY,
    get_first_arrivals,
    build_payload_schema_mark,
    resolve_payload_schema,
    flatten_payload,
    with_metadata_columns,
)
from cartlake.session import materialize
from cartlake.tables import Table
from cartlake.tables.table import Marks, Staged, collect_part_keys

Period = Literal["week", "month"]


def _is_typed(delivery: DataFrame) -> bool:
    return RECORD_KEY in delivery.columns


def _ensure_day_partitions(silver: Table) -> set[str]:
    """Partition the table by event day if needed, and return its existing partition values."""
    if not silver.exists():
        return set()
    if RECORD_KEY not in silver.version().schema.names:
        raise ValueError(
            f"{silver.name} was written without the digests that tell its records apart"
        )
    silver.lay_out(EVENT_DAY)
    return {part.key for part in silver.version().parts}


def find_new_records(silver: Table, delivery: DataFrame) -> DataFrame:
    """Return the delivery's cleaned records that are not yet in the table, including their metadata columns.

    Input that already has those columns is compared as is. It is read multiple times, so it should be materialized.
    """
    records_df = (
        delivery
        if _is_typed(delivery)
        else with_metadata_columns(get_first_arrivals(delivery))
    )
    if not _ensure_day_partitions(silver):
        return records_df
    records_df = records_df if _is_typed(delivery) else materialize(records_df)
    existing_keys_df = silver.read(
        bookkeeping=True, keys=collect_part_keys(records_df, EVENT_DAY)
    ).select(RECORD_KEY)
    # Semi join first so that Spark can broadcast a small delivery and avoid shuffling the existing hashes.
    return records_df.join(
        existing_keys_df.join(records_df, RECORD_KEY, "left_semi"),
        RECORD_KEY,
        "left_anti",
    ).select(records_df.columns)


def _deduplicate_and_partition_by_day(
    delivery: DataFrame, schema: StructType
) -> DataFrame:
    """Return deduplicated, typed records with their earliest landing time and few event days per partition.

    A single range shuffle co-locates duplicates, clusters rows by day, and spreads a skewed day or timestamp across
    many tasks. Payloads are cleaned after the shuffle because a delivery may come from a single input file.
    """
    if _is_typed(delivery):
        return deduplicate(
            delivery.repartitionByRange("event_time", RECORD_KEY),
            earliest=FIRST_LANDED_AT,
        )
    parsed_df = delivery.select(*RECORD_COLUMNS, "landed_at").withColumn(
        "event_time", to_event_time(col("event_time"))
    )
    partitioned_df = parsed_df.repartitionByRange(
        "event_time", "event_id", "user_id", "event_type"
    )
    records_df = deduplicate(
        partitioned_df.withColumn("payload", clean_payload(col("payload"))),
        earliest="landed_at",
    )
    return flatten_payload(with_metadata_columns(records_df), schema)


def _stage_new_records(silver: Table, records_df: DataFrame) -> Staged:
    """Stage records not yet in the table. Only records for existing day partitions are deduplicated and restaged."""
    existing_days = _ensure_day_partitions(silver)
    staged = silver.stage(records_df, by=EVENT_DAY)
    overlapping_parts = [part for part in staged.parts if part.key in existing_days]
    if not overlapping_parts:
        return staged
    new_records_df = find_new_records(
        silver, silver.read_staged(replace(staged, parts=overlapping_parts))
    )
    restaged = silver.stage(new_records_df.hint("rebalance", EVENT_DAY), by=EVENT_DAY)
    return replace(
        staged,
        parts=restaged.parts
        + [part for part in staged.parts if part.key not in existing_days],
    )


def add_delivery(
    silver: Table,
    delivery: DataFrame,
    marks: Marks | None = None,
    payload_schema: StructType | None = None,
) -> int:
    """Append a delivery's new records as a single table version and return the number appended.

    The first delivery may declare a ``payload_schema``, which then applies to all later ones; see
    ``resolve_payload_schema``. A delivery with no new records or marks does not create a version.

    The delivery can contain raw events or rows that already have Silver's typed and metadata columns.
    """
    schema, marks = resolve_payload_schema(silver, payload_schema), marks or {}
    staged = _stage_new_records(
        silver, _deduplicate_and_partition_by_day(delivery, schema)
    )
    if (
        staged.row_count
        or not silver.exists()
        or any(silver.mark(name) != marks[name] for name in marks)
    ):
        silver.append(staged, marks=marks | build_payload_schema_mark(schema), **marks)
    return staged.row_count


def iter_deliveries(
    raw_df: DataFrame, since: str | None = None, period: Period = "month"
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the ISO start date and rows of each non-empty UTC month or week of ``landed_at``, oldest first.

    Weeks start on Monday.
    """
    if period not in ("week", "month"):
        raise ValueError(f"period must be 'week' or 'month', not {period!r}")
    landed_at = col("landed_at")
    if since:
        raw_df = raw_df.filter(landed_at >= midnight(date.fromisoformat(since)))
    for (start,) in sorted(
        raw_df.select(trunc(utc_day(landed_at), period)).distinct().collect()
    ):
        next_start = (
            start + timedelta(weeks=1)
            if period == "week"
            else (start + timedelta(days=31)).replace(day=1)
        )
        yield start.isoformat(), raw_df.filter(
            (landed_at >= midnight(start)) & (landed_at < midnight(next_start))
        )


def load_deliveries(
    silver: Table,
    raw_df: DataFrame,
    payload_schema: StructType | None = None,
    period: Period = "month",
) -> Iterator[str]:
    """Load raw events into Silver one period at a time, yielding each period's start date after it is committed.

    Each period is checkpointed in the same commit as its rows. A later call resumes at the checkpointed
    period, since more data may have landed in it, and skips earlier periods.
    """
    for period_start, delivery in iter_deliveries(
        raw_df, silver.mark("delivery"), period
    ):
        add_delivery(silver, delivery, {"delivery": period_start}, payload_schema)
        yield period_start


def catch_up_silver(
    silver: Table,
    raw_df: DataFrame,
    payload_schema: StructType | None = None,
    period: Period = "month",
) -> list[str]:
    """Load all pending deliveries and return their start dates. The table is created even if there is no data."""
    period_starts = list(load_deliveries(silver, raw_df, payload_schema, period))
    if not silver.exists():
        add_delivery(silver, raw_df, payload_schema=payload_schema)
    return period_starts


def catch_up_from_bronze(
    silver: Table, bronze: Table, payload_schema: StructType | None = None
) -> int:
    """Load new records appended to Bronze since the last processed version and return the number added to Silver.

    Rows ingested from files use Bronze's latest commit time as ``landed_at``. If Bronze has since been rewritten,
    all of its rows are compared against Silver.
    """
    processed_version = silver.mark("bronze_version")
    latest_version = bronze.version()
    if processed_version == latest_version.version_no and payload_schema is None:
        return 0
    appended_df = (
        None
        if processed_version is None
        else bronze.read_added(processed_version, latest_version.version_no)
    )
    bronze_df = (
        bronze.read(latest_version.version_no) if appended_df is None else appended_df
    )
    if "landed_at" not in bronze_df.columns:
        bronze_df = bronze_df.withColumn("landed_at", lit(latest_version.committed_at))
    if bronze.mark("quoting") == "rfc4180":
        bronze_df = bronze_df.withColumn("payload", csv_quote(col("payload")))
    return add_delivery(
        silver, bronze_df, {"bronze_version": latest_version.version_no}, payload_schema
    )
