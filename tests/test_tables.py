"""Tests for versioned tables and their SQL views."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import assert_true, col, lit

from cartlake import Lake
from cartlake.schemas import PRODUCTS
from cartlake.tables import (
    ConcurrentWriteError,
    DuplicateKeyError,
    SchemaMismatchError,
    TableNotFoundError,
    UnknownVersionError,
)
from tests.builders import create_df, make_product
from tests.compare import assert_rows, collect_rows

ROWS = [
    make_product("a", "1.50"),
    make_product("a", "1.50"),
    make_product("b", None, "Calçados"),
    make_product(None, "3.00"),
]


@pytest.fixture
def table(spark, lake):
    table = lake.table("bronze.things")
    table.replace(create_df(spark, ROWS, PRODUCTS), source="test")
    return table


def test_table_can_be_replaced_by_query_on_itself(table):
    original_df = table.read()
    table.replace(table.read().withColumn("price", lit(0)))
    assert dict(table.read().dtypes)["price"] == "int"
    assert_rows(table.read().select("price"), [(0,)] * 4)
    assert_rows(table.read(0), ROWS)
    assert_rows(original_df, ROWS)


def test_restore_reverts_rows_and_schema_without_copying_files(table):
    table.replace(table.read().drop("price").limit(1))
    table.restore(0)
    assert_rows(table.read(), ROWS)
    assert table.read().inputFiles() == table.read(0).inputFiles()
    assert collect_rows(table.describe())[-1] == (4, "price", "decimal(18,2)")
    assert len(collect_rows(table.describe(1))) == 3


def test_history_lists_every_write_newest_first(table):
    table.append(table.read())
    table.restore(0)
    history = table.history().collect()
    assert [
        (row.version_no, row.operation, row.row_count, row.restored_version)
        for row in history
    ] == [
        (2, "restore", 4, 0),
        (1, "append", 8, None),
        (0, "replace", 4, None),
    ]
    assert history[0].committed_at >= history[1].committed_at >= history[2].committed_at
    assert history[2].parameters == '{"source": "test"}' and history[2].user_name


@pytest.mark.parametrize("version", [-1, 1, 99])
def test_unknown_version_is_rejected(table, version):
    for operation in (table.read, table.restore):
        with pytest.raises(UnknownVersionError):
            operation(version)
    assert table.version_count() == 1


def test_failed_write_leaves_table_unchanged(spark, lake, table):
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99, "lost task").isNull()
    )
    for target in (table, lake.table("gold.never_written")):
        with pytest.raises(Exception, match="lost task"):
            target.replace(failing_df)
    assert table.version_count() == 1
    assert_rows(table.read(), ROWS)
    assert [listed_table.name for listed_table in lake.tables()] == [table.name]
    with pytest.raises(TableNotFoundError):
        lake.table("gold.never_written").read()


def test_concurrent_write_is_detected(lake, table, monkeypatch):
    original_stage = table.stage

    def stage_with_concurrent_commit(df):
        lake.table(table.name).restore(0)
        return original_stage(df)

    monkeypatch.setattr(table, "stage", stage_with_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        table.append(table.read())
    assert table.version().operation == "restore"


def test_append_requires_schema_evolution_for_new_columns_and_rejects_type_changes(
    table,
):
    with_brand_df = (
        table.read()
        .filter("product_id = 'b'")
        .select(lit("Acme").alias("brand"), "product_id")
    )
    invalid_appends = [
        (with_brand_df, False),
        (table.read().withColumn("price", lit(0)), True),
        (table.read().withColumnRenamed("price", "Price"), True),
    ]
    for batch_df, evolve_schema in invalid_appends:
        with pytest.raises(SchemaMismatchError):
            table.append(batch_df, evolve_schema=evolve_schema)
    assert table.version_count() == 1

    table.append(with_brand_df, evolve_schema=True)
    assert (table.read().columns, table.read(0).columns) == (
        [*PRODUCTS.names, "brand"],
        PRODUCTS.names,
    )
    assert_rows(
        table.read(), [*[(*row, None) for row in ROWS], ("b", None, None, None, "Acme")]
    )


def test_upsert_replaces_whole_rows_and_never_matches_null_keys(spark, table):
    source_rows = [make_product("a", None, None), make_product("c", "9.00")]
    table.upsert(
        create_df(spark, [*source_rows, make_product(None, "7.00")], PRODUCTS),
        ["product_id"],
    )
    table.upsert(create_df(spark, source_rows, PRODUCTS), ["product_id"])
    for version in (1, 2):
        assert_rows(
            table.read(version), [*source_rows, *ROWS[2:], make_product(None, "7.00")]
        )
    with pytest.raises(DuplicateKeyError):
        table.upsert(create_df(spark, ROWS, PRODUCTS), ["product_id"])


def test_marks_are_inherited_and_restored_with_version(table):
    table.append(table.read(), marks={"delivery": 1})
    table.append(table.read(), marks={"other": "x"})
    assert (table.mark("delivery"), table.mark("other")) == (1, "x")
    table.restore(1)
    assert (table.mark("delivery"), table.mark("other")) == (1, None)


def test_read_added_returns_appended_rows_until_table_is_replaced(spark, table):
    table.append(create_df(spark, [make_product("c", "1.00")], PRODUCTS))
    assert_rows(table.read_added(0), [make_product("c", "1.00")])
    assert_rows(table.read_added(1), [])
    table.compact()
    table.append(create_df(spark, [make_product("d", "1.00")], PRODUCTS))
    assert_rows(
        table.read_added(0), [make_product("c", "1.00"), make_product("d", "1.00")]
    )
    table.replace(table.read())
    assert table.read_added(0) is None


def test_partitions_are_read_and_replaced_independently_and_preserved_by_compaction(
    spark, named_lake
):
    table = named_lake.table("gold.numbers")
    df = create_df(spark, [(1, 0), (2, 1), (3, 1), (4, None)], "id int, _day int")
    table.append(df)
    assert table.read(keys={"1"}).count() == 4
    table.replace_parts({"1"}, create_df(spark, [(5, 1), (6, -2)], df.schema), "_day")
    assert_rows(table.read(keys={"1", "null"}), [(4,), (5,)])
    table.append(table.stage(df.filter("id = 1"), by="_day"))
    table.compact()
    assert {part.key: part.row_count for part in table.version().parts} == {
        "-2": 1,
        "0": 2,
        "1": 1,
        "null": 1,
    }
    assert_rows(spark.table(table.sql_name), [(1,), (1,), (4,), (5,), (6,)])


def test_sql_reads_earlier_and_current_versions_in_one_query(spark, lake):
    table = lake.table("gold.numbers")
    for count in (3, 5):
        table.replace(spark.range(count))
    query = "SELECT * FROM IDENTIFIER(:current) EXCEPT SELECT * FROM IDENTIFIER(:first)"
    assert_rows(lake.sql(query, current=table, first=table.read(0)), [(3,), (4,)])


def test_sql_view_reflects_current_version(spark, named_lake):
    table = named_lake.table("bronze.things")
    table.create(PRODUCTS)
    assert (
        spark.table(table.sql_name).dtypes == table.read().dtypes
        and spark.table(table.sql_name).count() == 0
    )
    writes = [
        lambda: table.append(create_df(spark, ROWS, PRODUCTS)),
        lambda: table.append(table.read()),
        lambda: table.append(
            table.read().withColumns({"brand": lit("x"), "_own": lit(1)}),
            evolve_schema=True,
        ),
        lambda: table.replace(table.read().withColumn("price", lit(0))),
        lambda: table.restore(1),
    ]
    for write in writes:
        write()
        assert spark.table(table.sql_name).dtypes == table.read().dtypes
        assert_rows(spark.sql(f"SELECT * FROM {table.sql_name}"), table.read())
    assert (
        "_own" not in table.read(3).columns
        and "_own" in table.read(3, bookkeeping=True).columns
    )


def test_sql_parameters_are_bound_not_interpolated(spark, named_lake):
    table = named_lake.table("bronze.things")
    table.replace(create_df(spark, ROWS, PRODUCTS))
    spark.sql(f"DROP VIEW {table.sql_name}")
    query = "WITH chosen AS (SELECT * FROM IDENTIFIER(:things) WHERE product_id = :id) SELECT sum(price) FROM chosen"
    assert_rows(named_lake.sql(query, things=table, id="a"), [(Decimal("3.00"),)])
    assert_rows(named_lake.sql(query, things=table, id="a' OR 1 = 1 --"), [(None,)])


def test_dropping_namespaces_preserves_table_data(spark, named_lake):
    table = named_lake.table("bronze.things")
    table.replace(create_df(spark, ROWS, PRODUCTS))
    for namespace in named_lake.create_layers():
        spark.sql(f"DROP SCHEMA {namespace} CASCADE")
    named_lake.create_layers()
    named_lake.publish()
    assert_rows(spark.table(table.sql_name), ROWS)


@pytest.mark.parametrize(
    "name", ["things", "models.things", "gold.../up", "gold.a; DROP TABLE b"]
)
def test_invalid_table_name_is_rejected(lake: Lake, name):
    with pytest.raises(ValueError, match="named like"):
        lake.table(name)
