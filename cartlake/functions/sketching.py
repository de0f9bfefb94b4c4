"""Helpers for two-stage sketch aggregation.

An aggregate such as ``percentile_approx`` sends one sketch per input split to a single task, which overloads that
task on large datasets. Pre-aggregating by ``merge_group`` distributes the merge work.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

NUM_MERGE_GROUPS = 256
MAX_SKETCH_K = 65_535


def merge_group() -> Column:
    """Return a grouping key that is constant within a partition, so it creates no extra partial sketches."""
    return (spark_partition_id() % NUM_MERGE_GROUPS).alias("merge_group")


def quantile_sketch(column: Column, rank_error: float) -> Column:
    """Aggregate values into a KLL sketch with a normalized rank error within ``rank_error`` with high probability."""
    # A sketch of size k has a rank error of about 3 / k in 1% of cases, and practically never 8 / k.
    if not 8 / MAX_SKETCH_K <= rank_error <= 1:
        raise ValueError(
            f"a sketch can meet a rank error from {8 / MAX_SKETCH_K:.6f} to 1, not {rank_error}"
        )
    return kll_sketch_agg_double(column.cast("double"), int(8 / rank_error))


def merged_quantiles(sketches: Column | str, probabilities: Iterable[float]) -> Column:
    """Aggregate sketches into an array of quantiles, each an actual input value. Return null if there are no values."""
    merged = kll_merge_agg_double(sketches)
    quantiles = kll_sketch_get_quantile_double(merged, lit(list(probabilities)))
    return when(kll_sketch_get_n_double(merged) > 0, quantiles)
