"""Quality gates for building Silver: quarantine invalid records, or reject entire deliveries."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.types import StructType

from cartlake.functions.json_text import is_object
from cartlake.functions.measures import is_missing, total
from cartlake.functions.quoting import clean_payload
from cartlake.functions.times import to_event_time, utc_day
from cartlake.operators.rows import compute_once, flatten_struct, not_null
from cartlake.plans.silver import (
    FIRST_LANDED_AT,
    SILVER_TABLE,
    clean_records,
    get_first_arrivals,
    build_payload_schema_mark,
    get_payload_schema,
    flatten_payload,
    with_metadata_columns,
    with_parsed_payload,
)
from cartlake.session import materialize, run_concurrently
from cartlake.tables import Lake, Table

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "silver.quarantined_events"
DELIVERY_TABLE = "silver.delivery_checks"


def _first_failure_reason(event_time: Column, is_well_formed: Column) -> Column:
    return (
        when(is_missing("event_id"), "missing_event_id")
        .when(is_missing("user_id"), "missing_user_id")
        .when(is_missing("event_type"), "missing_event_type")
        .when(event_time.isNull(), "bad_time")
        .when(~is_well_formed, "bad_payload")
    )


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Add a ``reason`` for rows that lack an id, a type, a parseable timestamp or a JSON object. Null if valid."""
    is_well_formed = is_object(clean_payload(col("payload")))
    return compute_once(
        raw,
        "reason",
        _first_failure_reason(to_event_time(col("event_time")), is_well_formed),
    )


def get_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return the invalid raw rows, unchanged, with their ``reason``."""
    return with_rejection_reason(raw).filter(not_null("reason"))


def validate_records(raw: DataFrame, schema: StructType) -> DataFrame:
    """Convert raw rows to the Silver schema and add a rejection ``reason``, parsing once and keeping duplicates.

    The input must carry the columns to quarantine in an ``as_landed`` struct, which is set to null for valid rows.
    """
    records = with_parsed_payload(with_metadata_columns(clean_records(raw)), schema)
    reason = _first_failure_reason(col("event_time"), not_null("payload"))
    validation_columns = {
        "reason": reason,
        "as_landed": when(reason.isNotNull(), col("as_landed")),
    }
    return flatten_struct(records.withColumns(validation_columns), "payload")


def load_with_quarantine(
    lake: Lake, raw: DataFrame, payload_schema: StructType | None = None
) -> Table:
    """Overwrite Silver with the valid records and the quarantine with the invalid raw rows. Return the quarantine.

    Each raw row is parsed and validated once. Neither table changes unless the row counts reconcile with the input.
    """
    silver = lake.table(SILVER_TABLE)
    quarantine = lake.table(QUARANTINE_TABLE)
    schema = payload_schema or get_payload_schema(silver)
    validated_df = materialize(
        validate_records(raw.withColumn("as_landed", struct("*")), schema)
    )
    columns = validated_df.drop("reason", "as_landed").columns
    valid_df = (
        validated_df.filter("reason IS NULL")
        .groupBy([name for name in columns if name != FIRST_LANDED_AT])
        .agg(F.min(FIRST_LANDED_AT).alias(FIRST_LANDED_AT), count("*").alias("_copies"))
    )
    staged_valid, staged_invalid, raw_count = run_concurrently(
        lake.spark,
        lambda: silver.stage(valid_df),
        lambda: quarantine.stage(
            validated_df.filter("reason IS NOT NULL").select("as_landed.*", "reason")
        ),
        raw.count,
    )
    valid_count = silver.read_staged(staged_valid).agg(total("_copies")).first()[0]
    if valid_count + staged_invalid.row_count != raw_count:
        raise RuntimeError(
            f"of {raw_count} raw rows, {valid_count} passed and {staged_invalid.row_count} failed"
        )
    quarantine.replace(staged_invalid, raw_rows=raw_count)
    metrics = {"raw_rows": raw_count, "quarantined_rows": staged_invalid.row_count}
    silver.replace(
        staged_valid.select(*columns),
        marks=build_payload_schema_mark(schema),
        **metrics,
    )
    return quarantine


def check_deliveries(raw: DataFrame) -> DataFrame:
    """One row per ``landing_day``. A day with any unreadable event time is refused, with an ``offending_time``.

    A missing time is not an unreadable one.
    """
    invalid_time = when(to_event_time(col("event_time")).isNull(), col("event_time"))
    time_counts = raw.groupBy(
        utc_day("landed_at").alias("landing_day"), invalid_time.alias("offending_time")
    ).count()
    daily_counts = time_counts.groupBy("landing_day").agg(
        F.sum("count").alias("raw_rows"),
        total(when(col("offending_time").isNotNull(), col("count"))).alias(
            "bad_time_rows"
        ),
        F.min("offending_time").alias("offending_time"),
    )
    return daily_counts.withColumn(
        "status", when(col("bad_time_rows") > 0, "refused").otherwise("loaded")
    )


def get_rejected_days(raw: DataFrame) -> list[date]:
    """Return the landing days that ``check_deliveries`` rejects, in ascending order."""
    rejected_df = check_deliveries(raw).filter(col("status") == "refused")
    return sorted(day for (day,) in rejected_df.select("landing_day").collect())


def load_valid_deliveries(
    lake: Lake, raw: DataFrame, payload_schema: StructType | None = None
) -> DataFrame:
    """Overwrite Silver with the records of deliveries that pass ``check_deliveries``, and store the check results.

    Return the results with ``silver_rows_added``, the number of Silver rows that first arrived in each delivery.
    """
    silver = lake.table(SILVER_TABLE)
    checks = lake.table(DELIVERY_TABLE)
    checks.replace(check_deliveries(raw))
    rejected_df = checks.read().filter(col("status") == "refused")
    num_rejected, last = rejected_df.agg(
        count("*"), F.max(struct("landing_day", "offending_time"))
    ).first()
    if num_rejected:
        log.warning(
            "%d deliveries refused, the last on %s for the time %r; see %s",
            num_rejected,
            *last,
            checks.name,
        )

    delivered_df = raw.withColumn("landing_day", utc_day("landed_at"))
    accepted_df = delivered_df.join(rejected_df, "landing_day", "left_anti")
    schema = payload_schema or get_payload_schema(silver)
    silver_df = flatten_payload(
        with_metadata_columns(get_first_arrivals(accepted_df)), schema
    )
    silver.replace(
        silver_df,
        marks=build_payload_schema_mark(schema),
        refused_deliveries=num_rejected,
    )

    rows_by_day = silver.read(bookkeeping=True).groupBy(
        utc_day(FIRST_LANDED_AT).alias("landing_day")
    )
    report = checks.read().join(
        rows_by_day.agg(count("*").alias("silver_rows_added")), "landing_day", "left"
    )
    return report.fillna({"silver_rows_added": 0})
