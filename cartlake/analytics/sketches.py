"""Approximate reports built on mergeable sketches whose size does not grow with the row count."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from cartlake.functions.sketching import merge_group, merged_quantiles, quantile_sketch
from cartlake.functions.times import utc_day
from cartlake.operators.rows import not_null

# A HyperLogLog (HLL) sketch with 2^13 registers has a standard error of about 1%.
_HLL_LG_CONFIG_K = 13


def active_users(silver: DataFrame) -> DataFrame:
    """Compute exact event counts and approximate distinct user and product counts per day, per month and overall.

    HLL sketches are built once at daily grain, then merged for the monthly and overall rollups.
    """

    def build_hll(col_name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return hll_sketch_agg(
            when(col(col_name).isNotNull(), xxhash64(col_name)), _HLL_LG_CONFIG_K
        )

    daily_sketches = (
        silver.filter(not_null("event_time"))
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            count("*").alias("events"),
            build_hll("user_id").alias("users"),
            build_hll("product_id").alias("products"),
        )
    )
    starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        daily_sketches.select("*", inline(array(periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("event_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in ("users", "products")
            ],
        )
    )


def click_time_quantiles(gold: DataFrame, rank_error: float = 0.004) -> DataFrame:
    """Compute the count, min, max, p50, p90 and p99 of ``click_seconds`` per category and event type.

    Count, min and max are exact. Each percentile is an observed value from its group, with a normalized
    rank error of at most ``rank_error``.
    """
    seconds = col("click_seconds")
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = merged_quantiles("sketch", probabilities.values())
    return (
        gold.filter(seconds.isNotNull())
        .select("category", "event_type", seconds, merge_group())
        .groupBy("category", "event_type", "merge_group")
        .agg(
            count("*").alias("value_count"),
            F.min(seconds).alias("min_seconds"),
            F.max(seconds).alias("max_seconds"),
            quantile_sketch(seconds, rank_error).alias("sketch"),
        )
        .groupBy("category", "event_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("min_seconds").alias("min_seconds"),
            *[
                percentiles[index].cast("int").alias(name)
                for index, name in enumerate(probabilities)
            ],
            F.max("max_seconds").alias("max_seconds"),
        )
    )


def find_heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Find high-frequency user and product IDs using top-k sketches, without shuffling the raw IDs.

    Every ID in at least ``share`` of the rows is returned, and no ID below half that threshold is.
    The error in ``approx_rows`` is less than ``share / 4`` of the total row count.
    """
    # Tracking m IDs bounds the error at 3.5 / m of the row count.
    max_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share) + 1
    ids = events.select(
        col("user_id").alias("user"), col("product_id").alias("product")
    )
    sketches = (
        ids.unpivot([], ids.columns, "id_kind", "id_value")
        .select("*", merge_group())
        .groupBy("id_kind", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(id_value, {max_tracked})").alias("sketch"),
            count("*").alias("rows"),
        )
        .groupBy("id_kind")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("rows").alias("rows"),
        )
    )
    candidates = sketches.select(
        "id_kind", "rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    heavy_hitters = candidates.filter(
        col("item").isNotNull() & (col("count") >= col("rows") * share * 0.75)
    )
    return heavy_hitters.select(
        "id_kind", col("item").alias("id_value"), col("count").alias("approx_rows")
    )
