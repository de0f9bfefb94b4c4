"""Tests for backtesting purchase predictions based on shopper history. The hand-written events are synthetic."""

from datetime import date
from cartlake.plans.silver import (
    get_first_arrivals,
    flatten_payload,
    with_metadata_columns,
)
from cartlake.propensity.backtest import build_shopper_histories
from cartlake.propensity.queries import BACKTEST_CUTOFFS, propensity_backtest
from cartlake.schemas import ELECTRONICS, PRODUCTS, PURCHASE, RAW_EVENTS
from tests.builders import create_df, payload, make_product, make_raw_event
from tests.compare import assert_rows, pairwise_auc, collect_rows


def test_features_are_point_in_time_correct_and_label_covers_next_four_weeks(spark):
    cutoff = date(2025, 2, 1)
    late_arrival_time = "2025-03-30 00:00:00"
    rows = [
        make_raw_event("1", kind=PURCHASE, text=payload(product_id="tv", age=30)),
        make_raw_event(
            "1",
            kind=PURCHASE,
            text=payload(product_id="tv", age=30),
            landed=late_arrival_time,
        ),
        make_raw_event(
            "2",
            "2025-01-31 12:00:00",
            text=payload(age=99),
            landed="2025-02-01 00:00:00",
        ),
        make_raw_event(
            "3", "2025-02-01 00:00:00", kind=PURCHASE, landed=late_arrival_time
        ),
        make_raw_event("4", "2025-01-31 00:00:00", user="bia"),
        make_raw_event("5", "2025-03-01 00:00:00", user="bia", kind=PURCHASE),
        make_raw_event("6", "2025-02-02 00:00:00", user="newcomer", kind=PURCHASE),
        make_raw_event("7", None),
        make_raw_event("8", user=None),
    ]
    silver_df = flatten_payload(
        with_metadata_columns(get_first_arrivals(create_df(spark, rows, RAW_EVENTS)))
    )
    products_df = create_df(
        spark,
        [*[make_product("tv", "1", ELECTRONICS)] * 2, make_product("tv", "1")],
        PRODUCTS,
    )
    expected = [
        (cutoff, "ana", 1, 1, 1, 21, 30.0, None, None, 1),
        (cutoff, "bia", 1, 0, 0, 1, None, None, None, 0),
    ]
    assert_rows(build_shopper_histories(silver_df, products_df, [cutoff]), expected)


def test_random_forest_meets_auc_threshold_on_holdout_period(spark, large_dir):
    result_df = propensity_backtest(spark, large_dir)
    holdout_df = result_df.filter(result_df.cutoff_date == BACKTEST_CUTOFFS[1]).select(
        "label", "score"
    )
    assert pairwise_auc(*zip(*collect_rows(holdout_df), strict=True)) >= 0.6
