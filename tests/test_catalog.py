"""Tests for merging catalog updates and recovering the product table."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartlake.catalog import recovery
from cartlake.catalog.updates import append_new_products, merge_batches, merge_updates
from cartlake.plans.bronze import PRODUCT_TABLE
from cartlake.schemas import MONEY, PRODUCT_UPDATES, PRODUCTS
from cartlake.tables import SchemaMismatchError
from tests.builders import create_df, make_product, update
from tests.compare import assert_rows

UNCHANGED_ROWS = [
    make_product("kept", "1"),
    make_product("kept", "2"),
    make_product(None, "3"),
    make_product(None, None),
]
EXISTING_ROWS = [
    make_product("twice", "1"),
    make_product("twice", "1"),
    *UNCHANGED_ROWS,
]
UPDATES = [
    update(1, 1, "2025-02-01", make_product("twice", "5")),
    update(2, 1, "2025-02-01", make_product("twice", None, None)),
    update(3, 2, "2025-01-01", make_product("twice", "7")),
    update(4, 2, None, make_product(None, "8")),
    update(5, 5, None, make_product("twice", "9")),
    update(6, 5, None, make_product("new", "0"), "Acme"),
]
UPSERTED_ROWS = [
    make_product("twice", None, None),
    make_product(None, "8"),
    make_product("new", "0"),
]


@pytest.fixture
def products(spark, lake):
    table = lake.table(PRODUCT_TABLE)
    table.replace(create_df(spark, EXISTING_ROWS, PRODUCTS))
    return table


@pytest.fixture
def updates(spark):
    return create_df(spark, UPDATES, PRODUCT_UPDATES)


def test_each_batch_creates_one_version(products, updates):
    assert [version.version_no for version in merge_batches(products, updates)] == [
        1,
        2,
        3,
    ]
    assert_rows(products.read(), UNCHANGED_ROWS + UPSERTED_ROWS)
    assert_rows(products.read(1), UNCHANGED_ROWS + UPSERTED_ROWS[:1])
    assert_rows(products.read(0), EXISTING_ROWS)


@pytest.mark.parametrize("order", list(permutations([1, 2, 5]))[1::2])
def test_merge_is_idempotent_and_independent_of_batch_order(products, updates, order):
    for batch_no in (*order, 2):
        merge_updates(products, updates.filter(col("batch_no") == batch_no))
    assert_rows(products.read(), UNCHANGED_ROWS + UPSERTED_ROWS)


def test_merge_rejects_mismatched_column_type(products, updates):
    with pytest.raises(SchemaMismatchError, match="price"):
        merge_updates(
            products, updates.withColumn("price", col("price").cast("double"))
        )
    assert products.version_count() == 1


def test_brand_column_requires_schema_evolution_and_is_included_in_later_merges(
    spark, products, updates
):
    with pytest.raises(SchemaMismatchError, match="brand"):
        append_new_products(products, updates)
    append_new_products(products, updates, evolve_schema=True)
    assert_rows(
        products.read(),
        [*[(*row, None) for row in EXISTING_ROWS], (*make_product("new", "0"), "Acme")],
    )
    merge_updates(
        products,
        create_df(
            spark,
            [update(7, 6, None, make_product("kept", "1"), "Zed")],
            PRODUCT_UPDATES,
        ),
    )
    assert_rows(
        products.read().filter("brand IS NOT NULL").select("product_id"),
        [("new",), ("kept",)],
    )


def test_rollback_rejects_version_with_mismatched_schema(products):
    products.replace(products.read().withColumn("price", lit(0)))
    recovery.roll_back(products, 0)
    with pytest.raises(SchemaMismatchError, match="price is int"):
        recovery.roll_back(products, 1)
    assert_rows(
        recovery.read_all_versions(products)
        .groupBy("version_no", "price_type")
        .agg(F.sum("price")),
        [(0, "decimal(18,2)", 8), (1, "int", 0), (2, "decimal(18,2)", 8)],
    )


def test_restores_latest_version_with_enough_valid_prices(spark, lake):
    table = lake.table(PRODUCT_TABLE)
    rows = [make_product(str(index), "1") for index in range(10)]
    for count in (10, 9, 8):
        table.replace(
            create_df(spark, [*rows[:count], make_product("free", "0")], PRODUCTS)
        )
    table.replace(table.read(0).withColumn("price", lit(1)))
    table.replace(table.read(0).drop("price"))
    assert_rows(
        recovery.restore_last_healthy(table),
        [
            (0, 11, "decimal(18,2)", 10, True, False),
            (1, 10, "decimal(18,2)", 9, True, True),
            (2, 9, "decimal(18,2)", 8, False, False),
            (3, 11, "int", 11, False, False),
            (4, 11, None, 0, False, False),
        ],
    )
    recovery.restore_last_healthy(table)
    assert (table.version().version_no, table.version().restored_version) == (5, 1)
    recovery.restore_last_healthy(table, even_if_current=True)
    assert (table.version().version_no, table.version().restored_version) == (6, 5)


@pytest.mark.parametrize("batches_before_the_wipe", [0, 1])
def test_repair_restores_old_prices_and_preserves_later_updates(
    products, updates, batches_before_the_wipe
):
    is_before_overwrite = col("batch_no") <= batches_before_the_wipe
    good_version = merge_updates(
        products, updates.filter(is_before_overwrite)
    ).version_no
    products.replace(
        products.read(bookkeeping=True).withColumn("price", lit(0).cast(MONEY))
    )
    merge_updates(products, updates.filter(~is_before_overwrite))
    recovery.repair_prices(products, good_version)
    restored_rows = UNCHANGED_ROWS + UPSERTED_ROWS[:batches_before_the_wipe]
    updated_rows = UPSERTED_ROWS[batches_before_the_wipe:]
    assert_rows(
        products.read(bookkeeping=True).select(*PRODUCTS.names, recovery.PRICE_SOURCE),
        [
            *[(*row, "restored") for row in restored_rows],
            *[(*row, "update") for row in updated_rows],
        ],
    )


def test_repair_handles_overwrite_that_dropped_metadata_columns(products, updates):
    good_version = merge_updates(products, updates).version_no
    products.replace(products.read().withColumn("price", lit(0)))
    recovery.repair_prices(products, good_version)
    assert products.read().dtypes == products.read(0).dtypes
    assert_rows(products.read(), UNCHANGED_ROWS + UPSERTED_ROWS)
