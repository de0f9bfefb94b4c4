"""Feature diagnostics: label rates by segment, correlations and drift over time."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cartlake.functions.times import utc_month
from cartlake.operators.ordered import (
    RANGE_PARTITION_ID,
    with_running_totals,
    with_range_partition_id,
)
from cartlake.operators.rows import not_null, union_all
from cartlake.schemas import ATTRIBUTES, MONEY, NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES
from cartlake.session import materialize


def compute_segment_rates(labelled_df: DataFrame) -> DataFrame:
    """Compute row count, distinct shoppers, positives, positive rate and lift per categorical attribute value."""
    segments = materialize(
        labelled_df.unpivot(
            ["user_id", "label"], TEXT_ATTRIBUTES, "attribute_name", "attribute_value"
        )
        .groupBy("attribute_name", "attribute_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum("label").alias("positives"),
        )
    )
    rate = col("positives") / col("row_count")
    overall_rate = segments.agg(F.sum("positives") / F.sum("row_count")).scalar()
    return segments.withColumns({"rate": rate, "lift": try_divide(rate, overall_rate)})


def compute_correlations(labelled_df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the numeric attributes and the label.

    Each pair uses the rows where both columns are non-null. The result is null if either is constant in those rows.
    """
    pairs = list(combinations(sorted([*NUMERIC_ATTRIBUTES, "label"]), 2))
    values = array(
        [expr(f"struct(double({a}) AS x, double({b}) AS y)") for a, b in pairs]
    )
    observations = labelled_df.select(
        posexplode(values).alias("pair_no", "pair")
    ).select("pair_no", "pair.*")
    all_pairs = labelled_df.sparkSession.range(len(pairs), numPartitions=1).toDF(
        "pair_no"
    )

    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    clamped_coefficient = greatest(lit(-1.0), least(lit(1.0), coefficient))
    correlations = (
        union_all([observations.filter(not_null("x", "y")), all_pairs])
        .groupBy("pair_no")
        .agg(
            count("x").alias("pair_count"),
            when(both_vary, clamped_coefficient).alias("correlation"),
        )
    )
    column_a, column_b = (
        lit(list(names))[col("pair_no")] for names in zip(*pairs, strict=True)
    )
    return correlations.select(
        column_a.alias("column_a"),
        column_b.alias("column_b"),
        "pair_count",
        "correlation",
    )


def compute_monthly_drift(silver: DataFrame) -> DataFrame:
    """Compute the exact ``distance`` (0 to 1) between each attribute's monthly and overall distributions.

    Numeric attributes use the Kolmogorov-Smirnov distance and categorical ones the total variation distance. Both
    need only the values observed in the month, which avoids a cross join of months and values: the gap between the
    two CDFs peaks at or just before one of the month's values, and the positive and negative probability
    differences sum to the same magnitude.
    """
    observations = [
        struct(
            lit(name).alias("attribute_name"),
            (col(name) if name in NUMERIC_ATTRIBUTES else lit(None))
            .cast(MONEY)
            .alias("number"),
            (col(name) if name in TEXT_ATTRIBUTES else lit(None))
            .cast("string")
            .alias("text"),
        )
        for name in ATTRIBUTES
    ]
    value = struct("number", "text")
    has_value = col("number").isNotNull() | col("text").isNotNull()
    counts = (
        silver.filter(not_null("event_time"))
        .select(utc_month("event_time").alias("month_start"), *ATTRIBUTES)
        .select("month_start", inline(array(observations)))
        .groupBy("attribute_name", "number", "text", "month_start")
        .agg(count_if(has_value).alias("month"), count_if(~has_value).alias("nulls"))
    )
    partitioned = with_range_partition_id(
        counts, "attribute_name", "number", "text"
    ).withColumn("pooled", col("month"))
    totals = with_running_totals(
        partitioned, ["attribute_name", "month_start"], value, ["month"]
    )
    totals = with_running_totals(totals, ["attribute_name"], value, ["pooled"])
    totals = totals.withColumn(
        "pooled",
        F.sum("pooled").over(
            Window.partitionBy(RANGE_PARTITION_ID, "attribute_name", value)
        ),
    )

    def proportion_diff(month_col: str, pooled_col: str) -> Column:
        return try_divide(month_col, "month_overall") - try_divide(
            pooled_col, "pooled_overall"
        )

    pmf_diff = proportion_diff("month", "pooled")
    cdf_diff = proportion_diff("month_so_far", "pooled_so_far")
    ks_distance = F.max(greatest(F.abs(cdf_diff), F.abs(cdf_diff - pmf_diff)))
    total_variation = least(F.sum(greatest(pmf_diff, lit(0.0))), lit(1.0))
    distance = when(
        col("attribute_name").isin(NUMERIC_ATTRIBUTES), ks_distance
    ).otherwise(total_variation)
    return totals.groupBy("month_start", "attribute_name").agg(
        F.sum("month").alias("value_count"),
        F.sum("nulls").alias("null_count"),
        when(F.sum("month") > 0, distance).alias("distance"),
    )
