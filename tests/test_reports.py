"""Tests for the named reports, run against the stored tables of a lake with a trained random forest."""

import pytest
from pyspark.sql import functions as F
from cartlake.plans.bronze import BRONZE_TABLE
from cartlake.plans.gold import rebuild_gold
from cartlake.plans.queries import build_lake_with_silver
from cartlake.propensity.dataset import get_test_split, build_training_set
from cartlake.propensity.jobs import SCORES_TABLE, train_and_score
from cartlake.reports import REPORTS, run_report
from cartlake.sources.inputs import read_raw_events
from tests.compare import assert_rows

# Maps each report that has a SQL equivalent to the name of that query.
REPORT_QUERY_NAMES = {
    "field-quality": "payload_field_quality",
    "id-conflicts": "event_id_conflicts",
    "product-matches": "product_match_report",
    "misspelled-ids": "misspelled_product_ids",
    "event-details": "gold_event_details",
    "single-clicks": "double_click_removal",
    "category-funnel": "category_funnel",
    "ordered-funnel": "ordered_funnel",
    "abandoned-carts": "abandoned_carts",
    "sessions": "user_sessions",
    "shopper-profiles": "user_profiles",
    "top-products": "top_products",
    "daily-revenue": "daily_revenue_refresh",
    "drift": "feature_drift",
    "segment-rates": "segment_purchase_rates",
    "correlations": "feature_correlations",
    "baseline": "baseline_metrics",
}


@pytest.fixture(scope="module")
def full_lake(spark, sample_dir):
    lake = build_lake_with_silver(spark, sample_dir)
    lake.table(BRONZE_TABLE).replace(
        read_raw_events(spark, sample_dir).drop("landed_at")
    )
    train_and_score(lake, build_training_set(rebuild_gold(lake).read()))
    return lake


@pytest.mark.parametrize("name", ["lift", "calibration"])
def test_report_row_counts_sum_to_test_split_size(full_lake, name):
    test_df = get_test_split(full_lake.table(SCORES_TABLE).read())
    assert_rows(
        run_report(full_lake, name).agg(F.sum("row_count")), [(test_df.count(),)]
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in REPORTS
        if name not in (*REPORT_QUERY_NAMES, "lift", "calibration")
    ],
)
def test_model_or_sketch_based_report_is_not_empty(full_lake, name):
    assert run_report(full_lake, name).first() is not None
