"""Split historical data into ordered batches to backfill incremental and streaming jobs."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from cartlake.operators.joins import join_summary
from cartlake.operators.ordered import with_row_index


def split_by_range(df: DataFrame, col_name: str, count: int = 3) -> list[DataFrame]:
    """Split a DataFrame into at most ``count`` batches of roughly equal size, by ascending ranges of a column.

    Every row is in exactly one batch. The column must be numeric or temporal and must not contain nulls.
    """
    range_col = col(col_name)
    quantiles = [index / count for index in range(1, count)]
    boundaries = (
        df.agg(percentile_approx(range_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    if not boundaries:
        return [df]
    boundaries = sorted(set(boundaries))
    middle_batches = [
        df.filter((range_col > lower) & (range_col <= upper))
        for lower, upper in pairwise(boundaries)
    ]
    return [
        df.filter(range_col <= boundaries[0]),
        *middle_batches,
        df.filter(range_col > boundaries[-1]),
    ]


def split_files_in_half(lines: DataFrame) -> list[DataFrame]:
    """Split archived lines into two batches of whole files, in file name order.

    With an odd number of files, the first batch gets the extra file.
    """
    files_df, file_count = with_row_index(
        lines.select("file_name").distinct(), ["file_name"], "position"
    )
    median_name = (
        files_df.filter(col("position") == (file_count - 1) // 2)
        .agg(F.max("file_name"))
        .first()[0]
    )
    return [
        lines.filter(col("file_name") <= median_name),
        lines.filter(col("file_name") > median_name),
    ]


def split_files_round_robin(lines: DataFrame, count: int = 3) -> list[DataFrame]:
    """Split archived lines into ``count`` batches of whole files, assigned round-robin in file name order."""
    files_df, _ = with_row_index(
        lines.select("file_name").distinct(), ["file_name"], "position"
    )
    file_groups = [
        files_df.filter(col("position") % count == index) for index in range(count)
    ]
    return [
        join_summary(lines, group_df, ["file_name"], "left_semi")
        for group_df in file_groups
    ]
