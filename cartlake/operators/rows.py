"""Row-level transformations and deduplication."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return reduce(and_, [isnotnull(column(name)) for name in col_names])


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Set a column to an expensive expression, evaluating it only once per row.

    With a plain ``withColumn``, Catalyst inlines the expression into every downstream filter on the column,
    including filters inferred from joins. Wrapping it in a generator blocks that pushdown.
    """
    return df.withColumn(name, explode(array(expr)))


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Expand a struct column into its fields, preserving column order. A null struct yields null fields."""
    return df.select(
        [
            col(f"`{name}`.*") if col_name == name else column(col_name)
            for col_name in df.columns
        ]
    )


def deduplicate(df: DataFrame, earliest: str | None = None) -> DataFrame:
    """Remove duplicate rows, treating nulls as equal.

    The ``earliest`` column is excluded from the comparison and keeps its minimum value across duplicates.
    Partial aggregation removes duplicates before the shuffle, so heavily duplicated records don't cause skew.
    """
    if earliest is None:
        return df.distinct()
    dedup_keys = [column(name) for name in df.columns if name != earliest]
    return (
        df.groupBy(dedup_keys)
        .agg(F.min(earliest).alias(earliest))
        .select(*map(column, df.columns))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def preview(
    df: DataFrame, n: int = 100, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return ``n`` arbitrary rows, scanning only as much as needed, or the first ``n`` by ``order_by`` if given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
