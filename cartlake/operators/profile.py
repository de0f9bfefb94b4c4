"""Data profiling for any table: column statistics and means by weekday or month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import NumericType, StringType

from cartlake.functions.sketching import merge_group, merged_quantiles, quantile_sketch
from cartlake.functions.times import Grain, calendar_part, period_name
from cartlake.operators.ordered import with_running_totals, with_range_partition_id
from cartlake.operators.rows import column

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _get_columns_by_type(rows: DataFrame, *data_types: type) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, data_types)
    ]


def profile(
    rows: DataFrame, columns: Sequence[str] | None = None, rank_error: float = 0.001
) -> DataFrame:
    """Compute one row of typed statistics per numeric or string column in a single pass, ignoring nulls.

    Numeric columns get the mean, sample standard deviation, min, max, and approximate quartiles with a relative
    rank error of at most ``rank_error``. String columns get the min and max in code point order.
    """
    numeric_cols = _get_columns_by_type(rows, NumericType)
    col_names = [
        name
        for name in _get_columns_by_type(rows, NumericType, StringType)
        if columns is None or name in columns
    ]
    if not col_names:
        raise ValueError("there is no numeric or string column to profile")

    def build_partial_stats(name: str) -> Column:
        numeric_value = (column(name) if name in numeric_cols else lit(None)).cast(
            "double"
        )
        string_value = (lit(None) if name in numeric_cols else column(name)).cast(
            "string"
        )
        return struct(
            lit(name).alias("column_name"),
            F.count(column(name)).alias("count"),
            avg(numeric_value).alias("mean"),
            var_pop(numeric_value).alias("variance"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            quantile_sketch(numeric_value, rank_error).alias("sketch"),
            F.min(string_value).alias("min_text"),
            F.max(string_value).alias("max_text"),
        )

    # An all-null row doesn't affect the statistics and ensures every column is reported for an empty table.
    null_row_df = rows.sparkSession.range(1, numPartitions=1).select(
        [lit(None).alias(name) for name in col_names]
    )
    padded_df = (
        rows.select(*map(column, col_names))
        .union(null_row_df)
        .select("*", merge_group())
    )
    partial_stats_df = padded_df.groupBy("merge_group").agg(
        array(*map(build_partial_stats, col_names)).alias("all")
    )

    count = col("count")
    mean = col("mean")
    column_window = Window.partitionBy("column_name")
    overall_mean = try_divide(
        F.sum(count * mean).over(column_window), F.sum(count).over(column_window)
    )
    sum_of_squares = F.sum(
        count * (col("variance") + F.pow(mean - col("overall_mean"), 2))
    )
    quartiles = merged_quantiles("sketch", QUARTILES.values())
    return (
        partial_stats_df.select(inline("all"))
        .withColumn("overall_mean", overall_mean)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("value_count"),
            F.max("overall_mean").alias("mean_value"),
            sqrt(try_divide(sum_of_squares, F.sum(count) - 1)).alias("stddev_value"),
            F.min("min_value").alias("min_value"),
            *[quartiles[index].alias(label) for index, label in enumerate(QUARTILES)],
            F.max("max_value").alias("max_value"),
            F.min("min_text").alias("min_text"),
            F.max("max_text").alias("max_text"),
        )
    )


def exact_profile(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute one row of exact statistics per numeric column.

    Quartiles use the nearest-rank method: the smallest value whose cumulative fraction reaches the quantile.
    Spark's exact percentile collects all distinct values in one task, so this function instead counts each
    value and accumulates the counts across range partitions.
    """
    col_names = columns or _get_columns_by_type(rows, NumericType)
    if not col_names:
        raise ValueError("there is no numeric column to profile")
    value, weight = col("value"), col("weight")
    grouped_values = rows.unpivot(
        [], [column(name) for name in col_names], "column_name", "value"
    ).groupBy("column_name", value)
    partitioned_df = with_range_partition_id(
        grouped_values.agg(F.count(value).alias("weight"), F.count("*").alias("rows")),
        "column_name",
        value,
    )
    numeric_value = value.cast("double")
    totals_df = with_running_totals(
        partitioned_df.withColumn("mass", numeric_value * weight),
        ["column_name"],
        value,
        ["weight", "mass"],
    )

    count = col("weight_overall")
    mean = try_divide("mass_overall", "weight_overall")
    sum_of_squares = F.sum(weight * F.pow(numeric_value - mean, 2))
    stats_df = totals_df.groupBy("column_name").agg(
        F.sum(weight).alias("value_count"),
        (F.sum("rows") - F.sum(weight)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.max(mean).alias("mean_value"),
        sqrt(try_divide(sum_of_squares, F.sum(weight) - 1)).alias("stddev_value"),
        F.min(numeric_value).alias("min_value"),
        *[
            F.min(when(col("weight_so_far") >= count * quantile, numeric_value)).alias(
                label
            )
            for label, quantile in QUARTILES.items()
        ],
        F.max(numeric_value).alias("max_value"),
    )
    col_names_df = rows.sparkSession.range(1).select(
        explode(lit(list(col_names))).alias("column_name")
    )
    return col_names_df.join(stats_df, "column_name", "left").fillna(
        0, ["value_count", "null_count", "distinct_count"]
    )


def sort_by_calendar_period(df: DataFrame, grains: Sequence[Grain]) -> DataFrame:
    """Sort by ``grain`` in the given order, then by ``period_no`` rather than by period name."""
    return df.orderBy(array_position(lit(list(grains)), col("grain")), "period_no")


def mean_by_calendar_period(
    rows: DataFrame, date_col: str, value_col: str, *grains: Grain
) -> DataFrame:
    """Return the ``row_count`` and ``mean_value`` of finite values by weekday, month or both, in calendar order."""
    periods = [
        struct(
            lit(grain).alias("grain"), calendar_part(date_col, grain).alias("period_no")
        )
        for grain in grains
    ]
    period_label = coalesce(
        *[
            when(col("grain") == grain, period_name(col("period_no"), grain))
            for grain in grains
        ]
    )
    numeric_value = column(value_col).cast("double")
    means_df = (
        rows.filter(
            column(date_col).isNotNull() & (F.abs(numeric_value) < float("inf"))
        )
        .select(inline(array(periods)), numeric_value.alias("value"))
        .groupBy("grain", "period_no")
        .agg(
            period_label.alias("period_name"),
            F.count("*").alias("row_count"),
            avg("value").alias("mean_value"),
        )
    )
    return sort_by_calendar_period(means_df, grains)
