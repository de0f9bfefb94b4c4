"""Entry points that run the propensity jobs on a data directory. Each starts from the raw events, in a scratch lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.catalog.queries import reset_product_table
from cartlake.plans.gold import GOLD_TABLE
from cartlake.plans.queries import gold_rows, build_refreshed_lake, silver_rows
from cartlake.plans.silver import (
    FIRST_LANDED_AT,
    SILVER_TABLE,
    get_first_arrivals,
    flatten_payload,
)
from cartlake.propensity import backtest, baselines, diagnostics, targeting
from cartlake.propensity.dataset import (
    TRAINING_TABLE,
    get_test_split,
    get_train_split,
    build_training_set,
)
from cartlake.propensity.jobs import score_new_rows, train_and_score
from cartlake.schemas import PAYLOAD, select_fields
from cartlake.session import materialize, run_concurrently
from cartlake.sources.inputs import read_raw_events
from cartlake.tables import Lake

BACKTEST_CUTOFFS = [date(2025, 2, 1), date(2025, 3, 1)]


def _build_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_training_set(gold_rows(spark, data_dir))


def _store_training_set(lake: Lake, data_dir: str) -> DataFrame:
    table = lake.table(TRAINING_TABLE)
    table.replace(_build_labelled_rows(lake.spark, data_dir))
    return table.read()


def propensity_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training set: Gold rows labelled for electronics purchases and split by shopper."""
    return _store_training_set(Lake.scratch(spark), data_dir)


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest and score each labelled row with its probability of being an electronics purchase."""
    lake = Lake.scratch(spark)
    return train_and_score(
        lake, _store_training_set(lake, data_dir), learned_from=TRAINING_TABLE
    ).read()


def propensity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's features, four-week electronics purchase label and score at two cutoffs.

    The random forest is trained on the first cutoff only, so the second is an out-of-time test.
    """
    lake = Lake.scratch(spark)
    payload_schema = select_fields(
        PAYLOAD, "product_id", *backtest.MEAN_FEATURES.values()
    )
    records = get_first_arrivals(read_raw_events(spark, data_dir)).withColumnRenamed(
        "landed_at", FIRST_LANDED_AT
    )
    lake.table(SILVER_TABLE).replace(
        flatten_payload(records, payload_schema), source="raw_events"
    )
    reset_product_table(lake, data_dir)
    return backtest.run_backtest(lake, BACKTEST_CUTOFFS).read()


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact classification metrics for a baseline that uses only the purchase rate per device and NPS score."""
    return baselines.evaluate_segment_baseline(_build_labelled_rows(spark, data_dir))


def propensity_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the odds ratio of an electronics purchase per standard deviation of each numeric attribute."""
    return baselines.compute_odds_ratios(
        get_train_split(propensity_training_set(spark, data_dir))
    )


def segment_purchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the electronics purchase rate per device, operating system, traffic source, gender and region."""
    return diagnostics.compute_segment_rates(_build_labelled_rows(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the numeric attributes and the label to detect redundancy and target leakage."""
    return diagnostics.compute_correlations(_build_labelled_rows(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each attribute's monthly drift from its overall distribution to help decide when to retrain."""
    return diagnostics.compute_monthly_drift(silver_rows(spark, data_dir))


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into five segments by age, income, NPS and coupon use, and write the cluster centers."""
    shoppers, centers = targeting.segment_shoppers(
        silver_rows(spark, data_dir, list(targeting.CLUSTERING_FEATURES.values()))
    )
    Lake.scratch(spark).table(targeting.CENTERS_TABLE).replace(centers)
    return shoppers
