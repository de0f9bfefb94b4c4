"""Shared DataFrame helpers for the corpus operators."""

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from cartlake.session import materialize

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each text batch sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up the shuffle files used to compute it.

    Downstream stages read the materialized data, so they depend on neither those files nor the executors that held
    them. Config values already set on the session are not overridden.
    """
    conf = df.sparkSession.conf
    unset_keys = [key for key in _MATERIALIZE_CONF if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _MATERIALIZE_CONF[key])
        return materialize(df)
    finally:
        for key in unset_keys:
            conf.unset(key)


def total(df: DataFrame, column: Column) -> int:
    """Return the sum of a column, or 0 if the DataFrame is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def choose_partition_count(
    spark: SparkSession, total_size: float, partition_size: float
) -> int:
    """Return the partition count needed to stay within ``partition_size``, with at least one partition per core."""
    return max(
        math.ceil(total_size / partition_size), spark.sparkContext.defaultParallelism
    )


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1). It is deterministic, so task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def filter_by_keys(
    df: DataFrame, key: Sequence[Column], keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose key is in ``keys``, or with ``left_anti`` those whose key is not. The join is null-safe."""
    key_names = [unique_column_name(df, f"key_{i}") for i in range(len(key))]
    join_conditions = [
        key_col.eqNullSafe(col(name))
        for key_col, name in zip(key, key_names, strict=True)
    ]
    return df.join(keys.toDF(*key_names), join_conditions, how)


def iter_bounded_batches(
    df: DataFrame, size_of: Callable[[Row], int], max_size: int
) -> Iterator[list[Row]]:
    """Stream rows to the driver in batches whose total size is at most ``max_size``.

    An oversized row gets its own batch, and an empty DataFrame yields one empty batch. This bounds the size of each
    broadcast from a table of unknown size: the caller makes one pass per batch.
    """
    batch: list[Row] = []
    batch_size = 0
    for row in df.toLocalIterator():
        if batch and batch_size + size_of(row) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(row)
        batch_size += size_of(row)
    yield batch
