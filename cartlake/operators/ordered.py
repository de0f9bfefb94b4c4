"""Ranks and running totals over groups of any size.

A standard window processes an entire group in one task. To avoid that, rows are first split into range
partitions of roughly equal size. Each partition is processed independently, starting from an offset
aggregated from the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    first,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from cartlake.operators.rows import union_all
from cartlake.session import materialize, create_small_dataframe

RANGE_PARTITION_ID = "_stripe"


def with_range_partition_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a ``RANGE_PARTITION_ID`` column that is non-decreasing in sort order. Tied rows share a partition.

    Spark resamples the range boundaries on every evaluation, so the result is materialized to keep the IDs stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_PARTITION_ID, spark_partition_id()
        )
    )


def with_running_totals(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add per-key running totals (``<column>_so_far``, including ties) and grand totals (``<column>_overall``).

    Within each key, the range partition IDs must follow ``order_by``.
    """
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy(RANGE_PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = partitioned_df.groupBy(*keys, RANGE_PARTITION_ID).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets_df = subtotals_df.select(
        *keys,
        RANGE_PARTITION_ID,
        lit(True).alias("_opening"),
        *[F.sum(name).over(preceding_window).alias(name) for name in value_cols],
        *[F.sum(name).over(key_window).alias(f"{name}_overall") for name in value_cols],
    )
    partition_window = Window.partitionBy(RANGE_PARTITION_ID, *keys).orderBy(
        desc("_opening"), order_by
    )
    running_totals = {
        f"{name}_so_far": F.sum(name).over(partition_window) for name in value_cols
    }
    grand_totals = {
        f"{name}_overall": first(f"{name}_overall").over(partition_window)
        for name in value_cols
    }
    return (
        union_all([partitioned_df, offsets_df])
        .withColumns(running_totals | grand_totals)
        .filter("_opening IS NULL")
        .drop("_opening")
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index in the given order, breaking ties arbitrarily. Also return the row count."""
    indexed_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                RANGE_PARTITION_ID: spark_partition_id(),
                index_col: monotonically_increasing_id(),
            }
        )
    )
    # Safe to collect: one row per shuffle partition, regardless of input size.
    partition_stats = (
        indexed_df.groupBy(RANGE_PARTITION_ID)
        .agg(F.min(index_col), count("*"))
        .collect()
    )
    offsets, row_count = [], 0
    for partition_id, first_id, partition_size in sorted(partition_stats):
        offsets.append((partition_id, row_count - first_id))
        row_count += partition_size
    offsets_df = broadcast(
        create_small_dataframe(
            df.sparkSession, offsets, f"{RANGE_PARTITION_ID} int, _shift bigint"
        )
    )
    row_index = (col(index_col) + col("_shift")).alias(index_col)
    return (
        indexed_df.join(offsets_df, RANGE_PARTITION_ID).select(*df.columns, row_index),
        row_count,
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``n`` rows for each key, ranked from 1.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle, so large groups are
    not shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)
