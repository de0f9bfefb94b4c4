"""Impact analysis of product catalog changes on Gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from cartlake.functions.measures import MONEY_TOTAL, is_event, money_total
from cartlake.operators.joins import join_summary
from cartlake.operators.rows import union_all
from cartlake.schemas import PURCHASE


def catalog_impact(
    silver: DataFrame, old_catalog: DataFrame, new_catalog: DataFrame
) -> DataFrame:
    """Compare Gold row counts and purchase revenue per category under the old and new catalogs.

    Events are counted once per product and used to weight each catalog row, so neither Gold table has to be built.
    """
    event_counts = silver.groupBy("product_id").agg(
        count("*").alias("events"), count_if(is_event(PURCHASE)).alias("purchases")
    )
    combined_catalogs = union_all(
        catalog.select("product_id", "category", "price", lit(side).alias("side"))
        for side, catalog in (("before", old_catalog), ("after", new_catalog))
    )
    filters = {side: col("side") == side for side in ("before", "after")}
    revenue = col("price") * col("purchases")
    impact = (
        join_summary(combined_catalogs, event_counts, ["product_id"])
        .groupBy("category")
        .agg(
            *[
                F.sum(when(cond, col("events")).otherwise(0)).alias(f"rows_{side}")
                for side, cond in filters.items()
            ],
            *[
                money_total(when(cond, revenue)).alias(f"revenue_{side}")
                for side, cond in filters.items()
            ],
        )
    )
    revenue_change = col("revenue_after") - col("revenue_before")
    return impact.withColumn("revenue_change", revenue_change.cast(MONEY_TOTAL))
