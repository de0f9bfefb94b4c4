"""Upsert, merge and per-key aggregation operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from cartlake.operators.joins import join_summary
from cartlake.operators.rows import not_null, union_all


def latest_per_key(
    rows: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting first.

    Uses an aggregate rather than a window so that partial aggregation reduces hot keys before the shuffle.
    """
    latest = max_by(struct(*rows.columns), struct(*order_by))
    return rows.groupBy(*keys).agg(latest.alias("_latest")).select("_latest.*")


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, preserving their types so that totals can be merged repeatedly."""
    sum_exprs = [
        F.sum(f.name).cast(f.dataType).alias(f.name)
        for f in rows.schema
        if f.name not in keys
    ]
    return rows.groupBy(*keys).agg(*sum_exprs)


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count``, ignoring keys that contain nulls."""
    counts_df = (
        rows.filter(not_null(*keys)).groupBy(*keys).agg(count("*").alias("row_count"))
    )
    return counts_df.filter(col("row_count") > 1)


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all source rows plus the target rows with no matching source key. Null keys never match."""
    unmatched_df = target.join(source.select(*keys), list(keys), "left_anti")
    return union_all([unmatched_df, source]).select(target.columns)


def merge_latest_changes(
    target: DataFrame, changes_df: DataFrame, key: str, time_col: str, sequence_col: str
) -> DataFrame:
    """Merge full-row changes into the target, keeping the latest change per key regardless of arrival order.

    Changes are ordered by ``time_col``, then by the unique ``sequence_col``. The result retains both columns
    (null for rows that were never changed) so that later merges can detect stale changes. Changes with a
    null key never match and are inserted once each. The merge is idempotent.
    """
    target = union_all([target, changes_df.limit(0)])
    was_changed = col(sequence_col).isNotNull()
    dedup_keys = [key, when(col(key).isNull(), col(sequence_col))]
    latest_df = latest_per_key(
        union_all([target.filter(was_changed), changes_df]),
        dedup_keys,
        [time_col, sequence_col],
    )
    unchanged_df = join_summary(
        target.filter(~was_changed),
        changes_df.select(key).distinct(),
        [key],
        "left_anti",
    )
    return latest_df.unionByName(unchanged_df)
