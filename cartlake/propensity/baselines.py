"""Simple, interpretable baseline models that the random forest should outperform."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cartlake.operators.scaling import standardize_columns
from cartlake.propensity.metrics import evaluate
from cartlake.schemas import NUMERIC_ATTRIBUTES
from cartlake.session import materialize, create_small_dataframe

SEGMENT_COLUMNS = ["device", "nps_score"]


def evaluate_segment_baseline(labelled_df: DataFrame) -> DataFrame:
    """Evaluate a baseline that scores each row with the training purchase rate of its ``SEGMENT_COLUMNS`` group.

    Segments without training rows fall back to the overall training rate, which is also the decision threshold. All
    rows in a segment share a score, so they are pre-aggregated to counts instead of being joined to their rate.
    """
    counts = materialize(
        labelled_df.groupBy(*SEGMENT_COLUMNS, "split", "label").count()
    )
    train_count = when(col("split") == "train", col("count"))
    positives = F.sum(train_count * col("label"))
    total = F.sum(train_count)
    base_rate = counts.agg(positives / total).first()[0] or 0.0
    window = Window.partitionBy(*SEGMENT_COLUMNS)
    scored = counts.withColumn(
        "score", coalesce(positives.over(window) / total.over(window), lit(base_rate))
    )
    return evaluate(
        scored.withColumn("prediction", (col("score") > base_rate).cast("int")),
        weight=col("count"),
    )


def compute_odds_ratios(train_df: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit a logistic regression and return the ``odds_ratio`` of the intercept and each standardized numeric attribute.

    The model minimizes the mean log loss plus ``l2_penalty`` times the sum of the squared weights, with nulls
    imputed by the mean. The ratios are null unless the training data contains both classes.
    """
    terms = ["intercept", *NUMERIC_ATTRIBUTES]
    ratios = [None] * len(terms)
    if train_df.select("label").distinct().count() == 2:
        features = array_to_vector(
            standardize_columns(train_df, NUMERIC_ATTRIBUTES, count_nulls=True)
        )
        regression = LogisticRegression(
            family="binomial",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-12,
            maxIter=200,
        )
        model = regression.fit(train_df.select(features.alias("features"), "label"))
        ratios = [
            math.exp(weight)
            for weight in (model.intercept, *model.coefficients.toArray())
        ]
    return create_small_dataframe(
        train_df.sparkSession,
        list(zip(terms, ratios, strict=True)),
        "term string, odds_ratio double",
    )
