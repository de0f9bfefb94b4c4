"""Apply catalog updates to the product table.

Each update is a full product row. For each product ID, the update with the latest ``updated_at`` takes
precedence (nulls sort as oldest), with ties broken by the highest ``update_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartlake.operators.joins import join_summary
from cartlake.operators.merge import latest_per_key, merge_latest_changes
from cartlake.operators.rows import not_null
from cartlake.schemas import select_fields
from cartlake.tables import Table, Version
from cartlake.tables.table import Marks
from cartlake.tables.versions import require_columns

# Metadata columns identifying the update that wrote each row. They are null for rows from a full load.
UPDATED_AT = "_updated_at"
UPDATE_ID = "_update_id"


def merge_updates(
    products: Table,
    updates: DataFrame,
    marks: Marks | None = None,
    **parameters: object,
) -> Version:
    """Upsert updates into the product table in a single commit.

    The latest update for an ID replaces all rows with that ID, or is inserted if the ID is new. Each row tracks
    the update that wrote it, so late-arriving updates never overwrite newer ones and replays are idempotent.
    Columns not in the table schema are ignored, and type mismatches are rejected.
    """
    target_schema = products.version().public_schema
    columns = [name for name in target_schema.names if name in updates.columns]
    require_columns(
        updates.schema,
        select_fields(target_schema, *columns),
        f"changes to {products.name}",
    )
    changes = updates.select(
        *columns, col("updated_at").alias(UPDATED_AT), col("update_id").alias(UPDATE_ID)
    )
    merged = merge_latest_changes(
        products.read(bookkeeping=True), changes, "product_id", UPDATED_AT, UPDATE_ID
    )
    return products.replace(
        merged, operation="merge", marks=marks, key="product_id", **parameters
    )


def merge_batches(products: Table, updates: DataFrame) -> list[Version]:
    """Merge batches in ascending ``batch_no`` order, committing one version per batch."""
    batch_numbers = sorted(
        batch_no for (batch_no,) in updates.select("batch_no").distinct().collect()
    )
    return [
        merge_updates(
            products, updates.filter(col("batch_no") == batch_no), batch_no=batch_no
        )
        for batch_no in batch_numbers
    ]


def append_new_products(
    products: Table, updates: DataFrame, *, evolve_schema: bool = False
) -> Version:
    """Append the latest update for each product ID not yet in the table, leaving existing rows unchanged.

    Updates with columns not in the table schema are rejected unless ``evolve_schema`` is set.
    """
    latest = latest_per_key(
        updates.filter(not_null("product_id")),
        ["product_id"],
        ["updated_at", "update_id"],
    )
    new_products = join_summary(
        latest,
        products.read().select("product_id").distinct(),
        ["product_id"],
        "left_anti",
    )
    return products.append(
        new_products.drop("update_id", "batch_no", "updated_at"),
        evolve_schema=evolve_schema,
    )


def delist_products(products: Table, catalog_export: DataFrame) -> Version:
    """Delete all rows whose product ID is missing from a full catalog export, in a single commit.

    IDs must match exactly, and rows with a null ID are kept. No rows are inserted or updated. Merging a later
    update for a deleted product reinserts it.
    """
    listed_ids = catalog_export.select("product_id").distinct()

    def drop_delisted(df: DataFrame) -> DataFrame:
        has_id = not_null("product_id")
        return df.filter(~has_id).unionByName(
            join_summary(df.filter(has_id), listed_ids, ["product_id"], "left_semi")
        )

    return products.delete(drop_delisted, reason="missing from the catalog export")
