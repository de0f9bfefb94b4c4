"""Recovery of rejected or dropped records whose intended values are unambiguous."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    timestamp_add,
    trim,
    when,
)

from cartlake.functions.json_text import is_object
from cartlake.functions.measures import is_event
from cartlake.functions.quoting import clean_payload, csv_quote
from cartlake.functions.times import to_event_time
from cartlake.operators.joins import join_summary
from cartlake.operators.rows import not_null
from cartlake.quality.gates import with_rejection_reason
from cartlake.schemas import PURCHASE

_DAY_FIRST_PATTERN = r"\A\s*(\d\d)/(\d\d)/(\d{4})"
_EPOCH_MILLIS_PATTERN = r"\A\s*\d{13}\s*\z"


def _normalize_time(text: Column) -> Column:
    utc_time = timestamp_add(
        "MILLISECOND", text.try_cast("bigint"), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    normalized = when(text.rlike(_EPOCH_MILLIS_PATTERN), utc_time.cast("string"))
    return normalized.otherwise(regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1"))


def _normalize_payload_quoting(text: Column) -> Column:
    trimmed = btrim(text, lit(" \t"))
    return when(is_object(trimmed), csv_quote(trimmed)).otherwise(trimmed)


def repair_rows(quarantined_df: DataFrame) -> DataFrame:
    """Normalize timestamps and payloads, then revalidate the rows. ``reason`` is null for rows that now pass.

    Day-first and epoch-millisecond timestamps become ISO strings. Payloads that are padded with tabs, or were
    never CSV-quoted, get the quoting that Silver expects. Values that still can't be parsed are left unchanged,
    and ``first_reason`` holds the original rejection reason.
    """
    event_time = col("event_time")
    payload = col("payload")
    normalized_df = quarantined_df.withColumnRenamed(
        "reason", "first_reason"
    ).withColumns(
        {
            "new_time": _normalize_time(event_time),
            "new_payload": _normalize_payload_quoting(payload),
        }
    )
    new_time = col("new_time")
    new_payload = col("new_payload")
    is_payload_repaired = ~is_object(clean_payload(payload)) & is_object(
        clean_payload(new_payload)
    )
    repaired_df = normalized_df.withColumns(
        {
            "event_time": when(to_event_time(new_time).isNotNull(), new_time).otherwise(
                event_time
            ),
            "payload": when(is_payload_repaired, new_payload).otherwise(payload),
        }
    )
    return with_rejection_reason(repaired_df.drop("new_time", "new_payload"))


def misspelled_product_ids(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Return the unknown product ids that match exactly one catalog id when case and padding are ignored.

    Each row includes that ``catalog_id`` and the number of events and purchases dropped from Gold by the mismatch.
    """
    join_key = lower(trim("product_id")).alias("folded_id")
    catalog = products.filter(not_null("product_id")).select("product_id").distinct()
    event_counts = silver.groupBy("product_id").agg(
        count("*").alias("event_count"), count_if(is_event(PURCHASE)).alias("purchases")
    )
    unmatched_df = join_summary(
        event_counts, catalog, ["product_id"], "left_anti"
    ).select("*", join_key)
    lookup_df = catalog.groupBy(join_key).agg(
        F.min("product_id").alias("catalog_id"), count("*").alias("spellings")
    )
    matched_df = join_summary(
        unmatched_df, lookup_df.filter("spellings = 1"), ["folded_id"]
    )
    return matched_df.select("product_id", "catalog_id", "event_count", "purchases")
