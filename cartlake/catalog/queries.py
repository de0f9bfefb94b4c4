"""Entry points for running the catalog jobs against a data directory. Each job uses its own scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.catalog.impact import catalog_impact
from cartlake.catalog.updates import (
    append_new_products,
    delist_products,
    merge_batches,
    merge_updates,
)
from cartlake.plans.bronze import PRODUCT_TABLE, build_products
from cartlake.plans.gold import update_gold
from cartlake.plans.queries import build_lake_with_silver, silver_rows
from cartlake.sources.feeds import CATALOG_CSV
from cartlake.sources.inputs import land_input, read_input
from cartlake.tables import Lake, Table


def reset_product_table(lake: Lake, data_dir: str) -> Table:
    """Overwrite the product table with the products in ``data_dir`` and return it."""
    table = lake.table(PRODUCT_TABLE)
    table.replace(read_input(lake.spark, data_dir, "products"), source="products")
    return table


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch of catalog updates as one version and return the resulting product table."""
    table = reset_product_table(Lake.scratch(spark), data_dir)
    merge_batches(table, read_input(spark, data_dir, "product_updates"))
    return table.read()


def product_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table as of the version before the last update batch, with its ``version_no``."""
    table = reset_product_table(Lake.scratch(spark), data_dir)
    merge_batches(table, read_input(spark, data_dir, "product_updates"))
    previous_version = max(table.version().version_no - 1, 0)
    return table.read(previous_version).select(
        lit(previous_version).cast("bigint").alias("version_no"), "*"
    )


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new products with schema evolution, adding a ``brand`` column that is null for existing rows."""
    table = reset_product_table(Lake.scratch(spark), data_dir)
    append_new_products(
        table, read_input(spark, data_dir, "product_updates"), evolve_schema=True
    )
    return table.read()


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the product table with the catalog export and report which products and columns changed."""
    lake = Lake.scratch(spark)
    reset_product_table(lake, data_dir)
    table = build_products(lake, land_input(spark, data_dir, "product_csv_lines"))
    return table.diff(0, 1, ["product_id"]).withColumnRenamed(
        "product_name_changed", "name_changed"
    )


def gold_refresh_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalog updates and return Gold refreshed from the stored Silver table."""
    lake = build_lake_with_silver(spark, data_dir)
    update_gold(lake)
    merge_updates(
        lake.table(PRODUCT_TABLE), read_input(spark, data_dir, "product_updates")
    )
    return update_gold(lake).read()


def product_delisting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete products missing from the catalog export and return the refreshed Gold table."""
    lake = build_lake_with_silver(spark, data_dir)
    update_gold(lake)
    catalog_export = CATALOG_CSV.read(
        spark.read, land_input(spark, data_dir, "product_csv_lines")
    )
    delist_products(lake.table(PRODUCT_TABLE), catalog_export)
    return update_gold(lake).read()


def gold_version_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the catalog updates would affect Gold row counts and revenue per category."""
    table = reset_product_table(Lake.scratch(spark), data_dir)
    merge_updates(table, read_input(spark, data_dir, "product_updates"))
    return catalog_impact(
        silver_rows(spark, data_dir, ["product_id"]), table.read(0), table.read(1)
    )
