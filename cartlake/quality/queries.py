"""Entry points for running the data quality checks against a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlake.catalog.queries import reset_product_table
from cartlake.plans.bronze import append_raw_events
from cartlake.plans.queries import silver_rows
from cartlake.plans.refresh import propagate_bronze_appends
from cartlake.plans.silver import build_silver, clean_records
from cartlake.plans.withdrawal import withdraw_deliveries
from cartlake.quality import files, gates, payloads, reconcile, repairs
from cartlake.session import run_concurrently
from cartlake.sources.feeds import (
    CATALOG_CSV,
    EVENT_CSV,
    read_app_lines,
    read_tracker_lines,
    select_valid_records,
)
from cartlake.sources.inputs import land_input, read_input, read_raw_events
from cartlake.tables import Lake


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each event and catalog file against its declared format: header, blank, short and long lines."""
    event_audit = files.audit_files(
        read_input(spark, data_dir, "event_csv_lines"), EVENT_CSV
    )
    return event_audit.union(
        files.audit_files(read_input(spark, data_dir, "product_csv_lines"), CATALOG_CSV)
    )


def product_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog lines that a strict load quarantines, with their rejection reasons."""
    return files.load_catalog_strictly(
        Lake.scratch(spark), read_input(spark, data_dir, "product_csv_lines")
    ).read()


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that a validated Silver load quarantines, with their rejection reasons."""
    return gates.load_with_quarantine(
        Lake.scratch(spark), read_raw_events(spark, data_dir)
    ).read()


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate the invalid raw rows after normalizing day-first and epoch timestamps and misquoted payloads."""
    return repairs.repair_rows(gates.get_invalid_rows(read_raw_events(spark, data_dir)))


def silver_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily delivery was loaded or rejected for an unparseable time, and the Silver rows added."""
    report = gates.load_valid_deliveries(
        Lake.scratch(spark), read_raw_events(spark, data_dir)
    )
    return report.drop("offending_time")


def delivery_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold after loading all raw events and then withdrawing each daily delivery with an unparseable time."""
    lake = Lake.scratch(spark)
    reset_product_table(lake, data_dir)
    bronze = append_raw_events(lake, read_raw_events(spark, data_dir))
    propagate_bronze_appends(lake)
    return withdraw_deliveries(lake, gates.get_rejected_days(bronze.read())).read()


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row reconciliation of the rows deduplicated, dropped or duplicated from Bronze to Gold."""
    raw, products = (
        read_input(spark, data_dir, name) for name in ("raw_events", "products")
    )
    return reconcile.reconcile_load(raw, silver_rows(spark, data_dir), products)


def product_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product ids whose events the Gold join silently drops or duplicates."""
    silver = silver_rows(spark, data_dir, ["product_id"])
    return reconcile.find_product_mismatches(
        silver, read_input(spark, data_dir, "products")
    )


def misspelled_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown product ids that match a catalog id except for case or padding, with dropped event counts."""
    silver = silver_rows(spark, data_dir, ["product_id"])
    return repairs.misspelled_product_ids(
        silver, read_input(spark, data_dir, "products")
    )


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event ids that are still duplicated in Silver, and the columns in which their rows differ.

    An id that is unique among the raw rows can't conflict, so only the others are cleaned and parsed.
    """
    candidates = reconcile.filter_duplicate_ids(
        read_input(spark, data_dir, "raw_events")
    )
    return reconcile.find_id_conflicts(build_silver(candidates))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-arrival delays per event day, to show when a day can be treated as complete."""
    return reconcile.compute_arrival_delays(read_raw_events(spark, data_dir))


def feed_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily row counts and user overlap across the CSV, JSON and log feeds."""
    inputs = ("event_csv_lines", "event_json_lines", "event_log_lines")
    csv, json, log = run_concurrently(
        spark, *[partial(land_input, spark, data_dir, name) for name in inputs]
    )
    return reconcile.compare_feeds(
        {
            "csv": clean_records(EVENT_CSV.read(spark.read, csv)),
            "json": select_valid_records(read_app_lines(spark.read, json)),
            "log": select_valid_records(read_tracker_lines(spark.read, log)),
        }
    )


def payload_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and values nulled by a type mismatch for each declared payload field."""
    return payloads.compute_field_quality(read_raw_events(spark, data_dir))


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys observed in the payloads, whether they are declared, and when they were first seen."""
    return payloads.compute_key_drift(read_raw_events(spark, data_dir))
