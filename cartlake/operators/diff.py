"""Diffing two snapshots of a table whose keys need not be unique."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, lit, struct, when

from cartlake.operators.joins import join_summary
from cartlake.operators.rows import column, union_all
from cartlake.session import materialize


def diff_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key whose rows differ, counting duplicates and using null-safe equality.

    ``change_type`` is "inserted", "deleted" or "updated"; ``rows_before`` and ``rows_after`` count the
    key's rows. For updated keys, ``<column>_changed`` indicates whether that column's set of values differs.
    A column missing from one side is treated as null on that side.

    The sides are never joined: whole rows are counted per side and the counts compared, so a key duplicated
    on both sides causes no join fan-out. Only the rows of changed keys are then compared column by column.
    """
    combined = union_all(
        [before.withColumn("_after", lit(False)), after.withColumn("_after", lit(True))]
    )
    value_cols = [name for name in combined.columns if name not in (*keys, "_after")]
    old_count = col("_old")
    new_count = col("_new")
    row_counts = materialize(
        combined.groupBy(*keys, *map(column, value_cols)).agg(
            count_if(~col("_after")).alias("_old"), count_if("_after").alias("_new")
        )
    )
    keyed = row_counts.withColumn("_key", struct(*keys))
    changed = join_summary(
        keyed,
        keyed.filter(old_count != new_count).select("_key").distinct(),
        ["_key"],
        "left_semi",
    )

    # Index i keeps only value column i. Each index counts all rows, so one is needed even without value columns.
    col_idx = col("_facet")
    value_counts = (
        changed.withColumn("_facet", explode(lit(list(range(max(len(value_cols), 1))))))
        .groupBy(
            *keys,
            col_idx,
            *[
                when(col_idx == i, column(name)).alias(name)
                for i, name in enumerate(value_cols)
            ],
        )
        .agg(F.sum(old_count).alias("_old"), F.sum(new_count).alias("_new"))
    )
    flags = [f"{name}_changed" for name in value_cols]
    per_key = value_counts.groupBy(*keys).agg(
        F.sum(when(col_idx == 0, old_count)).alias("rows_before"),
        F.sum(when(col_idx == 0, new_count)).alias("rows_after"),
        *[
            bool_or((col_idx == i) & ((old_count == 0) | (new_count == 0))).alias(flag)
            for i, flag in enumerate(flags)
        ],
    )
    change_type = (
        when(col("rows_before") == 0, "inserted")
        .when(col("rows_after") == 0, "deleted")
        .otherwise("updated")
    )
    return per_key.select(
        *keys,
        change_type.alias("change_type"),
        "rows_before",
        "rows_after",
        *[when(change_type == "updated", column(flag)).alias(flag) for flag in flags],
    )
