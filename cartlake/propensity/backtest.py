"""Out-of-time backtest of a model that predicts electronics purchases from each shopper's history.

Features are point-in-time: they use only events that both occurred and landed before the cutoff, which prevents data
leakage. The random forest is trained on the first cutoff only, and later cutoffs measure its performance over time.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    try_divide,
    when,
)

from cartlake.functions.measures import is_event
from cartlake.functions.times import DAY, micros, micros_between, midnight, utc_day
from cartlake.operators.joins import join_summary
from cartlake.operators.rows import not_null, union_all
from cartlake.plans.bronze import PRODUCT_TABLE
from cartlake.plans.silver import FIRST_LANDED_AT, SILVER_TABLE
from cartlake.propensity.features import learn_encoding
from cartlake.propensity.metrics import evaluate
from cartlake.propensity.models import (
    fit_propensity,
    forest,
    save_model,
    score,
    with_prediction,
)
from cartlake.schemas import ELECTRONICS, PURCHASE
from cartlake.session import materialize
from cartlake.tables import Lake, Table

log = logging.getLogger(__name__)

BACKTEST_TABLE = "gold.backtest_scores"
BACKTEST_METRICS_TABLE = "gold.backtest_metrics"
BACKTEST_MODEL = "next_purchase"

HORIZON = timedelta(days=28)

# Maps each feature name to the payload field it averages over a shopper's history.
MEAN_FEATURES = {
    "mean_age": "age",
    "mean_income_k": "monthly_income_k",
    "mean_nps": "nps_score",
}
FEATURE_COLUMNS = [
    "event_count",
    "purchases",
    "electronics_purchases",
    "idle_days",
    *MEAN_FEATURES,
]


def _with_electronics_flag(events: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``buys_electronics``. Only purchases are joined to the catalog, which is deduplicated by product id."""
    electronics = (
        products.filter(col("category") == ELECTRONICS).select("product_id").distinct()
    )
    is_purchase = is_event(PURCHASE) & not_null("product_id")
    flagged_products = electronics.withColumn("buys_electronics", lit(True))
    purchases = join_summary(
        events.filter(is_purchase), flagged_products, ["product_id"], "left"
    )
    return union_all([purchases, events.filter(~is_purchase)]).fillna(
        {"buys_electronics": False}
    )


def build_shopper_histories(
    silver: DataFrame,
    products: DataFrame,
    cutoffs: Sequence[date],
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` and a ``label`` for each ``cutoff_date`` and shopper with prior events.

    The label is 1 for an electronics purchase within ``horizon`` after the cutoff (UTC midnight), whenever it landed.
    ``silver`` must include its metadata columns. Rows with a null user id or event time are dropped, and a null
    landing time falls back to the event time. All features use partial aggregation, which reduces high-volume
    accounts before the shuffle.
    """
    events = _with_electronics_flag(
        silver.filter(not_null("user_id", "event_time")), products
    )
    cutoff = col("cutoff")
    buys_electronics = col("buys_electronics")
    in_history = greatest("event_time", FIRST_LANDED_AT) < cutoff
    in_horizon = micros_between(cutoff, "event_time").between(0, micros(horizon) - 1)
    idle_micros = micros_between(F.max(when(in_history, col("event_time"))), cutoff)

    def historical_mean(field: str) -> Column:
        value = when(in_history, col(field))
        return try_divide(F.sum(value).cast("double"), count(value))

    return (
        events.withColumn(
            "cutoff", explode(lit([midnight(day) for day in sorted(set(cutoffs))]))
        )
        .filter(in_history | (in_horizon & buys_electronics))
        .groupBy(cutoff, "user_id")
        .agg(
            count_if(in_history).alias("event_count"),
            count_if(in_history & is_event(PURCHASE)).alias("purchases"),
            count_if(in_history & buys_electronics).alias("electronics_purchases"),
            call_function("div", idle_micros, lit(micros(DAY)))
            .cast("int")
            .alias("idle_days"),
            *[
                historical_mean(field).alias(name)
                for name, field in MEAN_FEATURES.items()
            ],
            bool_or(in_horizon & buys_electronics).cast("int").alias("label"),
        )
        .filter("event_count > 0")
        .select(
            utc_day(cutoff).alias("cutoff_date"), "user_id", *FEATURE_COLUMNS, "label"
        )
    )


def run_backtest(
    lake: Lake, cutoffs: Sequence[date], horizon: timedelta = HORIZON
) -> Table:
    """Train and save a random forest on the earliest cutoff, score all cutoffs and return the scores table.

    Metrics for each cutoff are written to ``BACKTEST_METRICS_TABLE``, and ROC AUC is also logged.
    """
    silver = lake.table(SILVER_TABLE).read(bookkeeping=True)
    products = lake.table(PRODUCT_TABLE).read()
    histories = materialize(build_shopper_histories(silver, products, cutoffs, horizon))
    train_df = histories.filter(col("cutoff_date") == min(cutoffs))
    model = fit_propensity(
        train_df, forest(), learn_encoding(train_df, FEATURE_COLUMNS, text=[])
    )
    version = save_model(
        lake,
        model,
        BACKTEST_MODEL,
        cutoff=min(cutoffs).isoformat(),
        horizon_days=horizon / DAY,
    )

    scores = lake.table(BACKTEST_TABLE)
    metrics = lake.table(BACKTEST_METRICS_TABLE)
    scores.replace(score(model, histories), model_version=version)
    metrics.replace(
        evaluate(with_prediction(scores.read()), by=["cutoff_date"]),
        model_version=version,
    )
    for cutoff_date, auc in sorted(
        metrics.read().select("cutoff_date", "auc").collect()
    ):
        log.info("the area under the ROC curve at %s is %s", cutoff_date, auc)
    return scores
