"""Gap-based sessionization and deduplication of event bursts.

Both start by pre-aggregating events into time slots as wide as the gap. Events in one slot are always within
the gap of each other, so only each slot's first and last timestamps are needed afterwards. Even for a hot key,
the downstream window functions process at most one row per slot.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lag,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartlake.functions.times import micros, micros_between, time_slot

SLOT = "_slot"
SLOTS_PER_BLOCK = 4096


def aggregate_slot_spans(
    events: DataFrame, key: str, time_col: str, gap: timedelta, *counts: Column
) -> DataFrame:
    """Return a partial session per key and ``SLOT``, with ``session_start``, ``session_end`` and the given counts."""
    return events.groupBy(key, time_slot(time_col, gap).alias(SLOT)).agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        *counts
    )


def assign_session_starts(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Set each span's ``session_start`` to the start of its session.

    Spans that overlap or are at most ``gap`` apart belong to the same session.
    """
    key_window = Window.partitionBy(key).orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = micros_between(prev_max_end, "session_start") <= micros(gap)
    return (
        spans.withColumn(
            "_opens_at", when(is_same_session, None).otherwise(col("session_start"))
        )
        .withColumn("session_start", F.max("_opens_at").over(key_window))
        .drop("_opens_at")
    )


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, counts: Sequence[str]
) -> DataFrame:
    """Merge spans into one row per session: the key, ``session_start``, ``session_end`` and the summed counts.

    Sessions are spans themselves, so stored sessions can be merged with the spans of newer events.
    """
    sums = [F.sum(name).alias(name) for name in counts]
    sessionized = assign_session_starts(spans, key, gap)
    return sessionized.groupBy(key, "session_start").agg(
        F.max("session_end").alias("session_end"), *sums
    )


def deduplicate_bursts(
    events: DataFrame, time_col: str, tie_breaker: str, gap: timedelta
) -> DataFrame:
    """Keep the first event in each run of duplicates spaced at most ``gap`` apart. Timestamps must not be null.

    Events are duplicates if they match on all columns except ``time_col`` and ``tie_breaker``.
    """
    dedup_cols = [
        name for name in events.columns if name not in (time_col, tie_breaker)
    ]
    slots = events.groupBy(time_slot(time_col, gap).alias(SLOT), *dedup_cols).agg(
        F.min(struct(time_col, tie_breaker)).alias("_first"),
        F.max(time_col).alias("_last"),
    )
    # Short gaps produce many slots, so the window is partitioned into blocks. A slot depends only on the
    # previous one, so the last slot of each block is replicated to the next block.
    block_id = floor(col(SLOT) / SLOTS_PER_BLOCK)
    target_blocks = sequence(block_id, floor((col(SLOT) + 1) / SLOTS_PER_BLOCK))
    block_window = Window.partitionBy(
        xxhash64(*dedup_cols), "_block", *dedup_cols
    ).orderBy(SLOT)
    micros_since_prev = micros_between(
        lag("_last").over(block_window), col("_first")[time_col]
    )
    return (
        slots.withColumn("_block", explode(target_blocks))
        .withColumn("_pause", micros_since_prev)
        .filter(
            (col("_block") == block_id)
            & (col("_pause").isNull() | (col("_pause") > micros(gap)))
        )
        .select("_first.*", *dedup_cols)
        .select(events.columns)
    )
