"""The labelled dataset and train/test split for the propensity models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring, when

from cartlake.functions.measures import is_event
from cartlake.schemas import ATTRIBUTES, ELECTRONICS, PURCHASE

TRAINING_TABLE = "gold.training_set"

# Shoppers whose id ends in one of these (about 20%) are held out for testing.
TEST_ID_SUFFIXES = ["0", "5"]


def build_training_set(
    gold: DataFrame, event_type: str = PURCHASE, category: str = ELECTRONICS
) -> DataFrame:
    """Select each Gold row's user id and attributes, and add ``label`` and ``split`` columns.

    The label is 1 for the given event type in the given category. Event type, category and price are excluded to
    prevent target leakage. The split depends only on the user id, so no shopper appears in both splits and
    assignments stay stable as new data arrives.
    """
    label = is_event(event_type) & col("category").eqNullSafe(category)
    split = when(substring("user_id", -1, 1).isin(TEST_ID_SUFFIXES), "test").otherwise(
        "train"
    )
    return gold.select(
        "user_id", *ATTRIBUTES, label.cast("int").alias("label"), split.alias("split")
    )


def get_train_split(df: DataFrame) -> DataFrame:
    """Return the training rows."""
    return df.filter(col("split") == "train")


def get_test_split(df: DataFrame) -> DataFrame:
    """Return the held-out test rows, which must not be used for fitting."""
    return df.filter(col("split") == "test")
