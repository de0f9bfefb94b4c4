"""Uniform random shuffling into equal-sized shards, with one exchange of the rows and no Python on the executors.

1. Permute each input partition and materialize the result, so no later step depends on how the input was split.
2. Sample a hypergeometric matrix of row counts per input partition and shard, and split the permuted rows accordingly.
3. Exchange the rows and permute them within each shard. Shards are split into segments by a random key for this step,
   so a shard does not have to fit in one task.

Every arrangement with these shard sizes is equally likely. Results are deterministic for the same seed and input
partitions. Row values do not affect placement: nulls, empty or long texts and duplicates are distributed like any other
rows. Existing ``shard`` and ``slot`` columns are overwritten. Empty input produces empty output.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    concat,
    element_at,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from cartlake.llm.frames import unique_column_name, store
from cartlake.llm.hypergeometric import communication_matrix

# Maximum number of values to broadcast. Larger tables use a shuffle join.
_MAX_BROADCAST_CELLS = 2**25


def _broadcast_if_small(df: DataFrame, n_cells: int) -> DataFrame:
    return broadcast(df) if n_cells <= _MAX_BROADCAST_CELLS else df


def _cumulative_offsets(counts: Column) -> Column:
    initial = array(lit(0).cast("bigint"))
    return aggregate(
        counts,
        initial,
        lambda acc, count: concat(acc, array(element_at(acc, -1) + count)),
    )


def _find_shard_for_rank(starts: Column, rank: Column, n_shards: int) -> Column:
    """Binary search the start offsets for the shard whose range contains ``rank``."""
    strides = lit([2**power for power in reversed(range(n_shards.bit_length()))])
    return aggregate(
        strides,
        lit(0),
        lambda idx, stride: when(
            get(starts, idx + stride) <= rank, idx + stride
        ).otherwise(idx),
    )


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` in it, both zero-based. Shard sizes differ by at most one."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    temp_cols = [
        unique_column_name(df, f"_{name}")
        for name in ("sender", "rank", "key", "starts", "shard", "segment", "offset")
    ]
    partition_col, rank_col, key_col, starts_col, shard_col, segment_col, offset_col = (
        temp_cols
    )

    permuted = store(
        df.withColumn(key_col, xxhash64(lit(seed), monotonically_increasing_id()))
        .sortWithinPartitions(key_col)
        .drop(key_col)
        .withColumns(
            {
                partition_col: spark_partition_id(),
                rank_col: monotonically_increasing_id() % 2**33,
            }
        )
    )
    partition_sizes = store(
        permuted.groupBy(col(partition_col).alias("sender")).agg(
            F.count("*").alias("size")
        )
    )
    n_partitions = partition_sizes.count()
    matrix = communication_matrix(partition_sizes, n_shards, seed)
    matrix = store(
        matrix.select(
            col("sender").alias(partition_col),
            _cumulative_offsets(col("counts")).alias(starts_col),
        )
    )

    # Use about as many segments as input partitions to keep task sizes similar before and after the shuffle.
    segments_per_shard = max(math.ceil(n_partitions / n_shards), 1)
    assigned = (
        permuted.join(
            _broadcast_if_small(matrix, n_partitions * n_shards), partition_col
        )
        .withColumn(
            shard_col, _find_shard_for_rank(col(starts_col), col(rank_col), n_shards)
        )
        .withColumn(key_col, xxhash64(lit(seed), partition_col, rank_col))
        .withColumn(
            segment_col,
            col(shard_col) * segments_per_shard
            + pmod(key_col, lit(segments_per_shard)).cast("int"),
        )
    )
    shard_window = Window.partitionBy(shard_col).orderBy(segment_col)
    offsets = assigned.groupBy(shard_col, segment_col).count()
    offsets = offsets.select(
        segment_col,
        (F.sum("count").over(shard_window) - col("count")).alias(offset_col),
    )
    return (
        assigned.drop(starts_col)
        .repartitionById(n_shards * segments_per_shard, segment_col)
        .withColumn(
            rank_col,
            row_number().over(
                Window.partitionBy(segment_col).orderBy(
                    key_col, partition_col, rank_col
                )
            )
            - 1,
        )
        .join(
            _broadcast_if_small(offsets, 8 * n_shards * segments_per_shard), segment_col
        )
        .withColumns({"shard": col(shard_col), "slot": col(offset_col) + col(rank_col)})
        .drop(*temp_cols)
    )


def write_shards(df: DataFrame, output_dir: str, n_shards: int, seed: int = 0) -> None:
    """Shuffle rows into Parquet files under ``<output_dir>/shard=<n>``, sorted by slot. ``output_dir`` must not exist."""
    shuffle_into_shards(df, n_shards, seed).sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(output_dir, partitionBy="shard")
