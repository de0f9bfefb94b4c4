"""Materialized views over a stream of raw events: the hourly funnel, user sessions and feed health.

The funnel and session views each store their records in a table partitioned by day, and reprocess only the partitions
that new records affect. No watermark is used, so files are counted however far out of order they arrive, and the cost
of a micro-batch does not grow with the age of the stream. See ``start_table_sink`` for ``every``. Payloads are parsed
with Silver's payload schema unless ``payload_schema`` is given.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartlake.analytics.shoppers import SESSION_GAP
from cartlake.functions.measures import MONEY_TOTAL, funnel_counts, is_event
from cartlake.functions.times import (
    DAY,
    micros,
    micros_between,
    time_slot,
    to_event_time,
    utc_hour,
)
from cartlake.operators.gaps import SLOT, merge_spans, aggregate_slot_spans
from cartlake.operators.joins import join_dimension
from cartlake.operators.merge import sum_per_key
from cartlake.operators.rows import not_null
from cartlake.plans.bronze import PRODUCT_TABLE
from cartlake.plans.incremental import add_delivery
from cartlake.plans.silver import (
    EVENT_DAY,
    SILVER_TABLE,
    clean_records,
    get_payload_schema,
    with_parsed_payload,
)
from cartlake.schemas import PURCHASE, select_fields
from cartlake.streaming.sink import append_to_table, start_table_sink
from cartlake.tables import Lake, Table
from cartlake.tables.table import Marks, collect_part_keys

HOURLY_FUNNEL_TABLE = "gold.hourly_funnel"
UNTIMELY_TABLE = "silver.untimely_events"
SESSIONS_TABLE = "gold.sessions"
HEALTH_TABLE = "gold.feed_health"

# Allowed lateness for the funnel and session views, measured from event time to landing time.
MAX_DELAY = DAY


def is_timely() -> Column:
    """Return whether a raw event has a parseable event time and landed between 0 and ``MAX_DELAY`` after it."""
    delay = micros_between(to_event_time(col("event_time")), "landed_at")
    return delay.between(0, micros(MAX_DELAY)).eqNullSafe(True)


def _get_product_id_schema(lake: Lake, payload_schema: StructType | None) -> StructType:
    return select_fields(
        payload_schema or get_payload_schema(lake.table(SILVER_TABLE)), "product_id"
    )


def _start_view(
    lake: Lake,
    raw: DataFrame,
    view: Table,
    update_view: Callable[[DataFrame, Marks], None],
    every: str | None,
    payload_schema: StructType | None,
) -> StreamingQuery:
    """Deduplicate and store on-time records, then pass those the view has not processed to ``update_view``.

    The view tracks the records table's versions, so stopping between the two writes causes no loss or double counting.
    """
    records_table = lake.table(f"silver._{view.name.partition('.')[2]}_records")

    def sync_view() -> None:
        processed_version = view.mark("records_version")
        latest_version = records_table.version().version_no
        if processed_version is None:
            update_view(
                records_table.read(latest_version, bookkeeping=True),
                {"records_version": latest_version},
            )
        elif processed_version < latest_version:
            update_view(
                records_table.read_added(
                    processed_version, latest_version, bookkeeping=True
                ),
                {"records_version": latest_version},
            )
        else:
            view.publish()

    commit = partial(
        add_delivery,
        records_table,
        payload_schema=_get_product_id_schema(lake, payload_schema),
    )
    return start_table_sink(
        lake,
        raw.filter(is_timely()),
        records_table,
        commit,
        every=every,
        then=sync_view,
    )


def _merge_day_partitions(
    view: Table,
    days: set[str],
    new_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    time_col: str,
    marks: Marks,
) -> None:
    """Merge new rows with the view's partitions for ``days``, and write the result partitioned by day of ``time_col``."""
    merged_df = merge_fn(
        view.read(keys=days).unionByName(new_df) if view.exists() else new_df
    )
    merged_df = merged_df.withColumn(EVENT_DAY, time_slot(time_col, DAY)).hint(
        "rebalance", EVENT_DAY
    )
    view.replace_parts(days, merged_df, EVENT_DAY, marks=marks)


def start_untimely_events(
    lake: Lake, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Store, unchanged, the raw rows that fail ``is_timely`` and are excluded from the funnel and session views."""
    return append_to_table(lake, raw.filter(~is_timely()), UNTIMELY_TABLE, every)


def start_hourly_funnel(
    lake: Lake,
    raw: DataFrame,
    every: str | None = None,
    payload_schema: StructType | None = None,
) -> StreamingQuery:
    """Maintain funnel counts and revenue for on-time events, per event hour and category.

    Events are pre-aggregated by hour and product before the catalog join, so best sellers don't cause skew.
    """
    table = lake.table(HOURLY_FUNNEL_TABLE)

    def update_funnel(events_df: DataFrame, marks: Marks) -> None:
        counts_df = events_df.groupBy(
            utc_hour("event_time").alias("hour_start"), "product_id"
        ).agg(count("*").alias("event_count"), *funnel_counts())
        enriched_df = join_dimension(
            counts_df,
            lake.table(PRODUCT_TABLE).read(),
            "product_id",
            ["category", "price"],
        )
        revenue = coalesce(col("price") * col("purchases"), lit(0)).cast(MONEY_TOTAL)
        increments_df = enriched_df.withColumn("revenue", revenue).drop(
            "product_id", "price"
        )
        merge_fn = partial(sum_per_key, keys=["hour_start", "category"])
        _merge_day_partitions(
            table,
            collect_part_keys(events_df, EVENT_DAY),
            increments_df,
            merge_fn,
            "hour_start",
            marks,
        )

    return _start_view(lake, raw, table, update_funnel, every, payload_schema)


def start_sessions(
    lake: Lake,
    raw: DataFrame,
    every: str | None = None,
    payload_schema: StructType | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Sessionize on-time events and maintain one row per session, including open sessions.

    Each micro-batch recomputes only the sessions that end late enough to be affected by its earliest event.
    """
    table = lake.table(SESSIONS_TABLE)

    def update_sessions(events_df: DataFrame, marks: Marks) -> None:
        agg_exprs = count("*").alias("event_count"), count_if(is_event(PURCHASE)).alias(
            "purchases"
        )
        spans_df = aggregate_slot_spans(
            events_df, "user_id", "event_time", gap, *agg_exprs
        ).drop(SLOT)
        lookback_start = timestamp_micros(
            unix_micros(F.min("event_time")) - micros(gap)
        )
        first_day = (
            events_df.agg(time_slot(lookback_start, DAY)).first()[0]
            if table.exists()
            else None
        )
        parts = [] if first_day is None else table.version().parts
        affected_days = {part.key for part in parts if int(part.key) >= first_day}
        merge_fn = partial(
            merge_spans, key="user_id", gap=gap, counts=["event_count", "purchases"]
        )
        _merge_day_partitions(
            table, affected_days, spans_df, merge_fn, "session_end", marks
        )

    return _start_view(
        lake,
        raw.filter(not_null("user_id")),
        table,
        update_sessions,
        every,
        payload_schema,
    )


def start_load_monitor(
    lake: Lake,
    raw: DataFrame,
    every: str | None = None,
    payload_schema: StructType | None = None,
) -> StreamingQuery:
    """Maintain counts per landing hour of raw rows, invalid timestamps, malformed payloads and unknown products.

    The counts are additive, so they need no watermark and are independent of arrival order. With one row
    per hour, the table is small enough to overwrite on every micro-batch.
    """
    table = lake.table(HEALTH_TABLE)
    checks_df = with_parsed_payload(
        clean_records(raw), _get_product_id_schema(lake, payload_schema)
    ).select(
        utc_hour("landed_at").alias("landing_hour"),
        "payload.product_id",
        col("event_time").isNull().alias("bad_time"),
        col("payload").isNull().alias("bad_payload"),
    )

    def commit(batch_df: DataFrame, marks: Marks) -> None:
        counts_df = batch_df.groupBy("landing_hour", "product_id").agg(
            count("*").alias("raw_rows"),
            count_if("bad_time").alias("bad_time_rows"),
            count_if("bad_payload").alias("bad_payload_rows"),
        )
        catalog_df = (
            lake.table(PRODUCT_TABLE)
            .read()
            .select("product_id", lit(True).alias("listed"))
            .distinct()
        )
        is_unknown = col("product_id").isNotNull() & col("listed").isNull()
        increments_df = join_dimension(
            counts_df, catalog_df, "product_id", ["listed"], "left"
        ).withColumn(
            "unknown_product_rows", when(is_unknown, col("raw_rows")).otherwise(0)
        )
        metrics_df = increments_df.drop("product_id", "listed")
        if table.exists():
            metrics_df = table.read().unionByName(metrics_df)
        table.replace(
            sum_per_key(metrics_df, ["landing_hour"]), operation="merge", marks=marks
        )

    return start_table_sink(lake, checks_df, table, commit, every=every)
