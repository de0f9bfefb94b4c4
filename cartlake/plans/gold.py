"""Gold layer: cleaned events enriched with product catalog attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from cartlake.operators.joins import join_dimension
from cartlake.operators.rows import not_null
from cartlake.plans.bronze import PRODUCT_TABLE
from cartlake.plans.silver import SILVER_TABLE
from cartlake.tables import Lake, Table
from cartlake.tables.table import Marks, collect_part_keys

GOLD_TABLE = "gold.gold_events"
DETAILS_TABLE = "gold.event_details"

# Gold can be partitioned by a hash of the product ID so that a catalog change rewrites only the affected buckets.
PRODUCT_BUCKET = "_product_bucket"
PRODUCT_BUCKETS = 32

_CATALOG_COLUMNS = ["category", "price"]


def build_gold(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich events with the product's ``category`` and ``price``, then drop the event ID, time and product ID.

    Events with a null or unmatched product ID are dropped, and duplicate product IDs fan out their events;
    ``quality.reconcile`` accounts for both. Identical output rows are distinct events and are not deduplicated.
    """
    enriched_df = join_dimension(silver, products, "product_id", _CATALOG_COLUMNS)
    return enriched_df.drop("event_id", "event_time", "product_id")


def build_event_details(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Add product attributes and a ``has_product`` flag, keeping all Silver rows and columns for traceability."""
    catalog_df = products.withColumn("has_product", lit(True))
    details_df = join_dimension(
        silver,
        catalog_df,
        "product_id",
        ["product_name", "category", "price", "has_product"],
        "left",
    )
    return details_df.fillna({"has_product": False})


def _get_source_versions(lake: Lake) -> dict[str, int]:
    return {
        name: lake.table(name).version().version_no
        for name in (SILVER_TABLE, PRODUCT_TABLE)
    }


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn(
        PRODUCT_BUCKET, pmod(F.hash("product_id"), lit(PRODUCT_BUCKETS))
    )


def rebuild_gold(
    lake: Lake, marks: Marks | None = None, *, in_buckets: bool = False
) -> Table:
    """Fully rebuild Gold from the Silver and product tables, recording the source versions.

    With ``in_buckets``, each task writes one file per bucket, which avoids a full rewrite on the first catalog change.
    """
    source_versions = _get_source_versions(lake)
    silver_df, products_df = (
        lake.table(name).read(version) for name, version in source_versions.items()
    )
    gold = lake.table(GOLD_TABLE)
    staged = gold.stage(
        build_gold(_with_bucket(silver_df), products_df),
        PRODUCT_BUCKET if in_buckets else None,
    )
    gold.replace(
        staged,
        marks={"built_from": source_versions} | (marks or {}),
        sources=source_versions,
    )
    return gold


def _find_changed_buckets(old_df: DataFrame, new_df: DataFrame) -> set[str]:
    """Return the buckets of products whose Gold attributes or duplicate counts differ between two catalog versions."""
    signed_df = old_df.withColumn("sign", lit(-1)).union(
        new_df.withColumn("sign", lit(1))
    )
    diff_df = (
        signed_df.filter(not_null("product_id"))
        .groupBy(old_df.columns)
        .agg(F.sum("sign").alias("balance"))
    )
    return collect_part_keys(
        _with_bucket(diff_df.filter("balance != 0")), PRODUCT_BUCKET
    )


def update_gold(lake: Lake) -> Table:
    """Incrementally refresh Gold from the Silver and product tables, minimizing writes.

    New Silver rows are enriched and appended, and buckets with changed products are rebuilt. A full rebuild is only
    needed if Silver was rewritten or the catalog's column types changed. Nothing is written if Gold is up to date;
    compacting either source table does not make it stale.
    """
    gold = lake.table(GOLD_TABLE)
    silver = lake.table(SILVER_TABLE)
    source_versions = _get_source_versions(lake)
    previous_versions = gold.mark("built_from")
    marks = {"built_from": source_versions}
    if previous_versions and all(
        lake.table(name).is_unchanged_since(version)
        for name, version in previous_versions.items()
    ):
        return gold
    if previous_versions is None or PRODUCT_BUCKET not in gold.version().schema.names:
        return rebuild_gold(lake, in_buckets=True)
    appended_df = silver.read_added(
        previous_versions[SILVER_TABLE], source_versions[SILVER_TABLE]
    )
    product_versions = previous_versions[PRODUCT_TABLE], source_versions[PRODUCT_TABLE]
    old_products_df, products_df = (
        lake.table(PRODUCT_TABLE).read(version).select("product_id", *_CATALOG_COLUMNS)
        for version in product_versions
    )
    if appended_df is None or old_products_df.dtypes != products_df.dtypes:
        return rebuild_gold(lake, in_buckets=True)

    if product_versions[0] != product_versions[1] and (
        changed_buckets := _find_changed_buckets(old_products_df, products_df)
    ):
        in_changed_bucket = col(PRODUCT_BUCKET).isin(*map(int, changed_buckets))
        events_df = _with_bucket(silver.read(source_versions[SILVER_TABLE])).filter(
            in_changed_bucket
        )
        events_df = events_df.unionByName(
            _with_bucket(appended_df).filter(~in_changed_bucket)
        )
        gold.replace_parts(
            changed_buckets,
            build_gold(events_df, products_df),
            PRODUCT_BUCKET,
            marks=marks,
            sources=source_versions,
        )
    else:
        gold.append(
            build_gold(_with_bucket(appended_df), products_df),
            marks=marks,
            sources=source_versions,
        )
    gold.compact_small_parts()
    return gold
