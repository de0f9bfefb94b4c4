"""Join operators. None forces a broadcast: Spark chooses one based on its own size statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from cartlake.operators.ordered import RANGE_PARTITION_ID, with_range_partition_id
from cartlake.operators.rows import not_null, union_all


def _with_shuffle_hash_hint(dim_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if the dimension exceeds the broadcast threshold overall but not per partition."""
    if dim_df.isStreaming:
        return dim_df
    conf = dim_df.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = dim_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = conf.autoBroadcastJoinThreshold()
    return (
        dim_df.hint("shuffle_hash")
        if threshold < size_bytes <= threshold * conf.numShufflePartitions()
        else dim_df
    )


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str,
    columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Enrich the facts with the given dimension columns.

    Join keys must match exactly and null keys never match; duplicate dimension keys fan out the fact rows.
    If the dimension is too large to broadcast, adaptive query execution (AQE) splits skewed partitions. The facts
    are sorted only if the dimension's per-partition size also exceeds the broadcast threshold.
    """
    return fact_df.join(
        _with_shuffle_hash_hint(dim_df.select(on, *columns)), on, how
    ).select(*fact_df.columns, *columns)


def join_summary(
    fact_df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to an aggregate on its grouping keys without blocking AQE's skew join optimization.

    AQE only splits skewed partitions when both join inputs come directly from a shuffle and nothing else
    depends on their partitioning. An adjacent aggregate on the join keys shares that shuffle, which disables
    the optimization. Adding a hash of the keys as an extra join key forces a separate shuffle.
    """
    left_df, right_df = (
        df.withColumn("_key_hash", xxhash64(*keys)) for df in (fact_df, summary_df)
    )
    return left_df.join(right_df, ["_key_hash", *keys], how).drop("_key_hash")


def filter_by_presence(
    df: DataFrame, other_df: DataFrame, columns: Sequence[str], present: bool
) -> DataFrame:
    """Apply a null-safe semi join on ``columns`` if ``present`` is true, or a null-safe anti join otherwise."""
    lookup_df = other_df.select(
        [col(name).alias(f"_other_{name}") for name in columns]
    ).distinct()
    join_conditions = [col(name).eqNullSafe(col(f"_other_{name}")) for name in columns]
    return df.join(lookup_df, join_conditions, "left_semi" if present else "left_anti")


def join_as_of(
    fact_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    fact_time: str,
    change_order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a struct with the latest change for each fact's key at or before its timestamp, or null if none exists.

    ``change_order`` lists the change timestamp column, followed by any tiebreakers. Null keys and timestamps
    never match.

    Facts and changes are unioned into one timeline and the changes are forward-filled, which avoids join
    fan-out. The timeline is range-partitioned to spread a hot key, or even a single hot timestamp, across
    many tasks.
    """
    change_time = change_order[0]
    value_cols = [
        col_name
        for col_name in changes_df.columns
        if col_name not in (key, *change_order)
    ]
    change_structs_df = changes_df.filter(not_null(key, change_time)).select(
        key,
        col(change_time).alias(fact_time),
        struct(*change_order, *value_cols).alias(name),
    )
    is_fact = col(name).isNull()
    timeline_df = with_range_partition_id(
        union_all([fact_df, change_structs_df]),
        key,
        fact_time,
        is_fact,
        xxhash64(*fact_df.columns),
    )

    preceding_window = (
        Window.partitionBy(key)
        .orderBy(RANGE_PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_changes_df = (
        timeline_df.groupBy(key, RANGE_PARTITION_ID)
        .agg(F.max(name).alias(name))
        .withColumn(name, F.max(name).over(preceding_window))
        .filter(~is_fact)
    )
    forward_fill_window = (
        Window.partitionBy(xxhash64(key), key, RANGE_PARTITION_ID)
        .orderBy(fact_time, "_is_fact")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([timeline_df, prior_changes_df])
        .withColumn("_is_fact", is_fact)
        .withColumn(name, F.max(name).over(forward_fill_window))
        .filter("_is_fact")
        .select(*fact_df.columns, name)
    )
