"""Registry of named reports that run against a lake's stored tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from cartlake.analytics import funnels, revenue, shoppers, sketches
from cartlake.plans.bronze import BRONZE_TABLE, PRODUCT_TABLE
from cartlake.plans.gold import GOLD_TABLE, build_event_details
from cartlake.plans.silver import SILVER_TABLE, get_payload_schema
from cartlake.propensity import baselines, diagnostics, metrics, targeting
from cartlake.propensity.dataset import (
    get_test_split,
    get_train_split,
    build_training_set,
)
from cartlake.propensity.jobs import SCORES_TABLE
from cartlake.quality import payloads, reconcile, repairs
from cartlake.tables import Lake

# Maps each report name to its function and input tables, in argument order.
REPORTS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "field-quality": (payloads.compute_field_quality, [BRONZE_TABLE]),
    "id-conflicts": (
        lambda silver: reconcile.find_id_conflicts(
            reconcile.filter_duplicate_ids(silver)
        ),
        [SILVER_TABLE],
    ),
    "product-matches": (
        reconcile.find_product_mismatches,
        [SILVER_TABLE, PRODUCT_TABLE],
    ),
    "misspelled-ids": (repairs.misspelled_product_ids, [SILVER_TABLE, PRODUCT_TABLE]),
    "event-details": (build_event_details, [SILVER_TABLE, PRODUCT_TABLE]),
    "single-clicks": (shoppers.drop_double_clicks, [SILVER_TABLE]),
    "category-funnel": (funnels.category_funnel, [GOLD_TABLE]),
    "ordered-funnel": (funnels.ordered_funnel, [SILVER_TABLE]),
    "abandoned-carts": (funnels.abandoned_carts, [SILVER_TABLE]),
    "sessions": (shoppers.user_sessions, [SILVER_TABLE]),
    "shopper-profiles": (shoppers.user_profiles, [SILVER_TABLE, PRODUCT_TABLE]),
    "shopper-segments": (
        lambda silver: targeting.segment_shoppers(silver)[0],
        [SILVER_TABLE],
    ),
    "top-products": (revenue.top_products, [SILVER_TABLE, PRODUCT_TABLE]),
    "daily-revenue": (revenue.daily_revenue, [SILVER_TABLE, PRODUCT_TABLE]),
    "active-users": (sketches.active_users, [SILVER_TABLE]),
    "click-times": (sketches.click_time_quantiles, [GOLD_TABLE]),
    "dominant-ids": (sketches.find_heavy_hitters, [SILVER_TABLE]),
    "drift": (diagnostics.compute_monthly_drift, [SILVER_TABLE]),
    "segment-rates": (
        lambda gold: diagnostics.compute_segment_rates(build_training_set(gold)),
        [GOLD_TABLE],
    ),
    "correlations": (
        lambda gold: diagnostics.compute_correlations(build_training_set(gold)),
        [GOLD_TABLE],
    ),
    "baseline": (
        lambda gold: baselines.evaluate_segment_baseline(build_training_set(gold)),
        [GOLD_TABLE],
    ),
    "odds": (
        lambda gold: baselines.compute_odds_ratios(
            get_train_split(build_training_set(gold))
        ),
        [GOLD_TABLE],
    ),
    "lift": (
        lambda scores: metrics.lift_by_decile(get_test_split(scores)),
        [SCORES_TABLE],
    ),
    "calibration": (
        lambda scores: metrics.calibration(get_test_split(scores)),
        [SCORES_TABLE],
    ),
    "threshold": (
        lambda scores: metrics.best_thresholds(get_train_split(scores)),
        [SCORES_TABLE],
    ),
    "audience": (targeting.rank_audience, [SCORES_TABLE]),
}


def run_report(lake: Lake, name: str) -> DataFrame:
    """Run the named report from ``REPORTS`` against the current versions of its input tables."""
    report, tables = REPORTS[name]
    if report is payloads.compute_field_quality:
        report = partial(report, schema=get_payload_schema(lake.table(SILVER_TABLE)))
    return report(*[lake.table(table).read() for table in tables])
