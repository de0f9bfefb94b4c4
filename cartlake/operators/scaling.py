"""Feature scaling for numeric columns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    lit,
    struct,
    try_divide,
    var_pop,
)


def standardize_columns(
    df: DataFrame, columns: Sequence[str], count_nulls: bool = False
) -> Column:
    """Eagerly compute each column's mean and sample standard deviation, and return an array of z-scores.

    Nulls and constant columns yield 0. With ``count_nulls``, the standard deviation is computed as if
    nulls were imputed with the mean.
    """
    numeric_cols = [F.col(name).cast("double") for name in columns]
    stat_exprs = [
        struct(count(x), avg(x), var_pop(x), F.min(x) < F.max(x)) for x in numeric_cols
    ]
    row_count, *column_stats = df.agg(count("*"), *stat_exprs).first()

    def compute_z_score(
        col: Column, value_count: int, mean: float, variance: float, has_variance: bool
    ) -> Column:
        if not has_variance:
            return lit(0.0)
        stddev = math.sqrt(
            variance * value_count / ((row_count if count_nulls else value_count) - 1)
        )
        return coalesce(try_divide(col - mean, lit(stddev)), lit(0.0))

    return array(
        [
            compute_z_score(col, *stats)
            for col, stats in zip(numeric_cols, column_stats, strict=True)
        ]
    )
