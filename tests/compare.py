"""Compare DataFrames with DuckDB query results by column names, types and values, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import cache
from typing import Any

import duckdb
import numpy
from pyspark.sql import DataFrame

from cartlake.sources.inputs import INPUT_SCHEMAS, input_path

_DUCKDB_TO_SPARK_TYPES = {"varchar": "string", "integer": "int"}


@cache
def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each input in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(input_path(data_dir, name)).create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns, strict=True)
    ]


def _sort_rows(rows: Iterable[Sequence[Any]]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return tuple(
            (v is not None, float(f"{v:.6g}") if isinstance(v, float) else v)
            for v in row
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence[Any]] | DataFrame) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    expected_rows = _sort_rows(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected
    )
    actual_rows = _sort_rows(collect_rows(df))
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result on ``data_dir``."""
    result = connect_duckdb(data_dir).sql(query)
    types = [
        _DUCKDB_TO_SPARK_TYPES.get(name, name)
        for name in (str(data_type).lower() for data_type in result.types)
    ]
    expected_dtypes = list(zip(result.columns, types, strict=True))
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_rows(df, result.fetchall())


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as 0.5."""
    is_positive = numpy.array(list(labels), dtype=bool)
    scores = numpy.array(list(scores))
    return float(
        (numpy.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2
    )
