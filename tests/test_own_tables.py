"""Tests for user-defined tables: CSV import and export, and time travel in SQL. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from cartlake.catalog.price_history import prices_by_version
from cartlake.plans.bronze import PRODUCT_TABLE
from cartlake.plans.csv_tables import load_csv_table
from cartlake.schemas import PRODUCTS
from cartlake.sources.files import write_csv
from cartlake.tables import SchemaMismatchError, UnknownVersionError
from tests.builders import create_df, make_product, parse_utc, write_lines
from tests.compare import assert_rows, collect_rows

EDGE_CASE_FRAGMENTS = [
    "",
    " ",
    "|",
    '"',
    "\\",
    "#",
    "\t",
    "ã",
    "\n",
    "\r",
    "\0",
    "null",
]


def round_trip(lake, base_dir, rows, ddl):
    write_csv(
        create_df(lake.spark, rows, ddl),
        str(base_dir / "files"),
        sep="|",
        rows_per_file=500,
    )
    table = load_csv_table(lake, str(base_dir / "files"), "default.own", ddl, sep="|")
    return lake.spark.table(table.sql_name)


def test_round_trip_preserves_strings_except_line_breaks_and_empty_values(
    named_lake, tmp_path
):
    texts = [
        first + second + third
        for first in EDGE_CASE_FRAGMENTS
        for second in EDGE_CASE_FRAGMENTS
        for third in EDGE_CASE_FRAGMENTS
    ]
    stored_df = round_trip(
        named_lake,
        tmp_path,
        [(text, text) for text in texts],
        "opening string, closing string",
    )
    expected = [text.replace("\n", " ").replace("\r", " ") or None for text in texts]
    assert_rows(stored_df, [(text, text) for text in expected])


def test_round_trip_preserves_typed_values(spark, named_lake, tmp_path):
    ddl = "day date, at timestamp, size double, flag boolean, amount decimal(18,2)"
    sizes = [float("nan"), float("inf"), float("-inf"), 0.1 + 0.2, 5e-324, -0.0]
    rows = [
        (
            date(2024, 2, 29),
            parse_utc("2024-01-01 00:00:00.000001"),
            size,
            True,
            Decimal("-0.01"),
        )
        for size in sizes
    ]
    rows += [
        (date(9999, 12, 31), parse_utc("1901-01-01 12:00:00"), 1e308, False, None),
        *[(None,) * 5] * 2,
    ]
    stored_df = round_trip(named_lake, tmp_path, rows, ddl)
    expected_df = create_df(spark, rows, ddl)
    assert stored_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, collect_rows(stored_df))) == sorted(
        map(repr, collect_rows(expected_df))
    )


def test_csv_load_rejects_hidden_column_name(lake, tmp_path):
    with pytest.raises(SchemaMismatchError, match="_id"):
        load_csv_table(
            lake, write_lines(tmp_path / "1.csv", ["id", "1"]), "default.own", "_id int"
        )
    assert lake.tables() == []


def test_sql_time_travel_reads_each_version_with_its_own_schema(spark, lake):
    table = lake.table(PRODUCT_TABLE)
    table.replace(
        create_df(
            spark,
            [make_product("tv", "1"), make_product("tv", "2"), make_product(None, "3")],
            PRODUCTS,
        )
    )
    table.replace(
        create_df(spark, [make_product("tv", None), make_product("TV", "4")], PRODUCTS)
    )
    table.replace(create_df(spark, [("TV", 0)], "product_id string, price int"))
    prices_df = prices_by_version(lake, 0, 1)
    assert_rows(
        prices_df, [("tv", Decimal(2), None, None), ("TV", None, Decimal(4), 0)]
    )
    assert [data_type for _, data_type in prices_df.dtypes[1:]] == [
        "decimal(18,2)",
        "decimal(18,2)",
        "int",
    ]
    with pytest.raises(UnknownVersionError):
        prices_by_version(lake, 0, 3)
    assert table.version_count() == 3
