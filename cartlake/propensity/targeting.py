"""Campaign targeting: audience ranking by propensity score, and shopper segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    desc,
    exists,
    lit,
    try_divide,
)

from cartlake.operators.ordered import with_row_index
from cartlake.operators.rows import not_null, union_all
from cartlake.operators.scaling import standardize_columns
from cartlake.propensity.models import SEED
from cartlake.session import materialize, create_small_dataframe

AUDIENCE_TABLE = "gold.audience"
CENTERS_TABLE = "gold.segment_centers"

# Maps each segmentation feature to the Silver column it averages per shopper.
CLUSTERING_FEATURES = {
    "mean_age": "age",
    "mean_income_k": "monthly_income_k",
    "mean_nps": "nps_score",
    "mean_coupons": "active_coupons",
}


def rank_audience(scored: DataFrame, one_in: int = 10) -> DataFrame:
    """Compute each shopper's mean score, rank non-buyers by it and flag the top ones as selected.

    Ties are broken by ascending user id. The top ``1 / one_in`` of ranked shoppers are selected, rounded up.
    """
    shoppers = materialize(
        scored.filter(not_null("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("row_count"),
            bool_or(col("label") == 1).alias("has_bought"),
            avg("score").alias("score"),
        )
    )
    prospects, num_prospects = with_row_index(
        shoppers.filter("NOT has_bought"), [desc("score"), "user_id"], "position"
    )
    position = col("position")
    return union_all([prospects, shoppers.filter("has_bought")]).select(
        *shoppers.columns,
        (position + 1).alias("rank_no"),
        (position * one_in < num_prospects).eqNullSafe(True).alias("is_selected"),
    )


def segment_shoppers(
    silver: DataFrame, num_segments: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Cluster shoppers with k-means on their standardized ``CLUSTERING_FEATURES``.

    Returns each shopper's features and ``segment_no``, and the cluster centers as z-scores.
    """
    means = [
        try_divide(F.sum(x).cast("double"), count(x)).alias(name)
        for name, x in CLUSTERING_FEATURES.items()
    ]
    shoppers = materialize(
        silver.filter(not_null("user_id")).groupBy("user_id").agg(*means)
    )
    scaled_features = standardize_columns(shoppers, list(CLUSTERING_FEATURES))
    if shoppers.filter(exists(scaled_features, lambda z_score: z_score != 0)).isEmpty():
        # MLlib fails unless at least two points differ.
        assignments, centers = shoppers.withColumn("segment_no", lit(0)), [
            [0.0] * len(CLUSTERING_FEATURES)
        ]
    else:
        features_df = shoppers.withColumn("features", array_to_vector(scaled_features))
        model = KMeans(
            k=num_segments, seed=SEED, maxIter=40, tol=0.01, predictionCol="segment_no"
        ).fit(features_df)
        assignments, centers = model.transform(features_df).drop("features"), [
            c.tolist() for c in model.clusterCenters()
        ]
    schema = ", ".join(
        ["segment_no int", *[f"{name} double" for name in CLUSTERING_FEATURES]]
    )
    return assignments, create_small_dataframe(
        silver.sparkSession, [(i, *center) for i, center in enumerate(centers)], schema
    )
