"""Withdraw (delete) bad batches from all three layers, preserving data loaded before and after them.

Each layer gets one new version, and earlier versions stay readable. A Silver record is deleted only if all its source
rows in Bronze are withdrawn, so Silver must have been loaded through Bronze. Only the affected event-day partitions
are rewritten; Gold is then rebuilt from Silver.

Bronze is written last. Until then it still holds the rows to delete, so an interrupted withdrawal is safe to rerun.
"""

from collections.abc import Collection
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, lit, when

from cartlake.functions.times import utc_day
from cartlake.plans.bronze import BRONZE_TABLE, FILE_URI, LANDING_DAY
from cartlake.plans.gold import update_gold
from cartlake.plans.silver import (
    EVENT_DAY,
    FIRST_LANDED_AT,
    RECORD_KEY,
    SILVER_TABLE,
    clean_records,
    with_metadata_columns,
)
from cartlake.session import materialize
from cartlake.sources.files import source_file
from cartlake.tables import Lake, Table
from cartlake.tables.table import part_key_column, collect_part_keys
from cartlake.tables.versions import require_columns


def withdraw_deliveries(lake: Lake, landing_days: Collection[date]) -> Table:
    """Delete all raw events that landed on the given UTC days, and return Gold. Days without rows have no effect."""
    require_columns(
        lake.table(BRONZE_TABLE).version().schema,
        {"landed_at": "timestamp"},
        BRONZE_TABLE,
    )
    days = sorted(day.isoformat() for day in landing_days)
    is_withdrawn = utc_day("landed_at").cast("string").isin(days)
    is_unaffected = ~utc_day(FIRST_LANDED_AT).cast("string").isin(days)
    return _withdraw(
        lake, is_withdrawn, is_unaffected, {LANDING_DAY: set(days)}, landing_days=days
    )


def withdraw_files(lake: Lake, file_names: Collection[str]) -> Table:
    """Delete the rows loaded from the given event files, and return Gold. Only a full refresh would reload them."""
    require_columns(
        lake.table(BRONZE_TABLE).version().schema, {FILE_URI: "string"}, BRONZE_TABLE
    )
    names = sorted(file_names)
    return _withdraw(
        lake, source_file(FILE_URI).isin(names), lit(False), {}, file_names=names
    )


def _withdraw(
    lake: Lake,
    condition: Column,
    is_unaffected: Column,
    partitions: dict[str, set[str]],
    **parameters: Any
) -> Table:
    """Withdraw Bronze rows matching ``condition``. ``is_unaffected`` matches Silver records known not to change."""
    bronze = lake.table(BRONZE_TABLE)
    silver = lake.table(SILVER_TABLE)
    require_columns(silver.version().schema, {RECORD_KEY: "binary"}, silver.name)
    is_withdrawn = condition.eqNullSafe(True)

    def read_bronze(partition_keys: set[str] | None = None) -> DataFrame:
        df = bronze.read(bookkeeping=True, keys=partition_keys).withColumn(
            "is_withdrawn", is_withdrawn
        )
        return with_metadata_columns(clean_records(df, bronze.mark("quoting", "raw")))

    event_days = collect_part_keys(
        read_bronze(partitions.get(bronze.version().layout)).filter("is_withdrawn"),
        EVENT_DAY,
    )
    changes = materialize(
        _plan_withdrawal_changes(
            read_bronze().filter(part_key_column(EVENT_DAY).isin(sorted(event_days)))
        )
    )

    silver.delete(
        lambda df: _apply_withdrawal_changes(df, changes, is_unaffected),
        {EVENT_DAY: event_days},
        **parameters
    )
    gold = update_gold(lake)
    bronze.delete(lambda df: df.filter(~is_withdrawn), partitions, **parameters)
    return gold


def _plan_withdrawal_changes(bronze_records: DataFrame) -> DataFrame:
    """Return a delete flag and the earliest remaining landing time for each record with a withdrawn source row.

    Only record hashes are shuffled, after map-side partial aggregation.
    """
    is_withdrawn = col("is_withdrawn")
    records = bronze_records.groupBy(RECORD_KEY).agg(
        bool_or(is_withdrawn).alias("is_touched"),
        bool_and(is_withdrawn).alias("_goes"),
        F.min(when(~is_withdrawn, col(FIRST_LANDED_AT))).alias("_next_landing"),
    )
    return records.filter("is_touched").drop("is_touched")


def _apply_withdrawal_changes(
    records: DataFrame, changes: DataFrame, is_unaffected: Column
) -> DataFrame:
    """Apply deletes and updates. Unaffected records skip the join to avoid a shuffle when ``changes`` is large."""
    candidates = records.filter(~is_unaffected.eqNullSafe(True))
    retained = candidates.join(changes, RECORD_KEY, "left").filter(
        ~col("_goes").eqNullSafe(True)
    )
    updated = retained.withColumn(
        FIRST_LANDED_AT, coalesce("_next_landing", FIRST_LANDED_AT)
    )
    return records.filter(is_unaffected).union(updated.select(records.columns))
