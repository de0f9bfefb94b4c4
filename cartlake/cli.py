"""Command-line interface for running routine jobs against a lake."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import astuple
from datetime import date, timedelta
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from cartlake.catalog import recovery
from cartlake.catalog.updates import delist_products, merge_batches
from cartlake.operators.profile import exact_profile, profile
from cartlake.plans import bronze
from cartlake.plans.bronze import BRONZE_TABLE, PRODUCT_TABLE
from cartlake.plans.csv_tables import load_csv_table
from cartlake.plans.gold import GOLD_TABLE, update_gold
from cartlake.plans.incremental import catch_up_silver
from cartlake.plans.refresh import propagate_bronze_appends, refresh_layers
from cartlake.plans.silver import SILVER_TABLE
from cartlake.plans.withdrawal import withdraw_deliveries, withdraw_files
from cartlake.propensity.backtest import BACKTEST_METRICS_TABLE, HORIZON, run_backtest
from cartlake.propensity.dataset import build_training_set
from cartlake.propensity.experiments import tune_forest
from cartlake.propensity.jobs import score_new_rows, train_and_score
from cartlake.propensity.metrics import evaluate
from cartlake.quality.checked_loads import catch_up_with_validation
from cartlake.quality.files import audit_files
from cartlake.quality.reconcile import reconcile_load
from cartlake.reports import REPORTS, run_report
from cartlake.schemas import PAYLOAD, PORTUGUESE_PAYLOAD, PRODUCT_UPDATES, RAW_EVENTS
from cartlake.session import build_session, create_small_dataframe
from cartlake.sources.archive import archive_lines
from cartlake.sources.feeds import CATALOG_CSV, EVENT_CSV
from cartlake.sources.files import write_csv
from cartlake.streaming import layers, live
from cartlake.streaming.sink import await_streams, read_parquet_stream
from cartlake.tables import Lake

Argument = tuple[str, dict[str, Any]]
Command = Callable[..., DataFrame]

_COMMANDS: dict[str, tuple[Command, tuple[Argument, ...]]] = {}

_LOADERS = {
    "events": bronze.append_new_files,
    "products": bronze.build_products,
    "app": bronze.load_app_events,
    "tracker": bronze.load_tracker_events,
    "raw": lambda lake, folder: bronze.append_raw_events(
        lake, _read_raw_events(lake, folder)
    ),
}
_PAYLOADS = {"english": PAYLOAD, "portuguese": PORTUGUESE_PAYLOAD}
_CSV_FEEDS = {feed.name: feed for feed in (EVENT_CSV, CATALOG_CSV)}
_STREAMS = {
    "layers": layers.start_silver_and_gold_stream,
    "checked-layers": layers.start_validated_stream,
    "funnel": live.start_hourly_funnel,
    "sessions": live.start_sessions,
    "monitor": live.start_load_monitor,
}
_WATCHERS = {
    "events": layers.start_bronze_stream,
    "layers": layers.start_layers_from_files,
    "app": layers.start_scoring,
}


def _read_raw_events(lake: Lake, folder: str) -> DataFrame:
    return lake.spark.read.schema(RAW_EVENTS).parquet(folder)


def _argument(name: str, description: str, **options: Any) -> Argument:
    return name, {"help": description, **options}


def _command(name: str, *arguments: Argument) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


_TABLE = _argument("table", "a table's name, such as gold.gold_events")
_VERSION = _argument("--version", "a version other than the current one", type=int)
_FOLDER = _argument("folder", "the landing folder")
_SEPARATOR = _argument("--sep", "the separator", default=",")
_INTO = _argument("--into", "a table to replace by the result")
_EVERY = _argument(
    "--every",
    "keep running at this interval, such as '1 minute', instead of ending when caught up",
)
_RAW_EVENTS = _argument(
    "raw_events", "a Parquet folder of raw events with their landed_at"
)
_KEYS = _argument(
    "--keys",
    "the language of the payloads' keys; by default that of Silver so far",
    choices=_PAYLOADS,
)


@_command(
    "refresh",
    _argument("events", "the landing folder of the event CSV files"),
    _argument("catalog", "the landing folder of the catalog CSV files"),
    _KEYS,
    _argument(
        "--quoting",
        "how to read quotes in the event files",
        choices=["raw", "rfc4180"],
        default="raw",
    ),
    _argument(
        "--on-error",
        "what an unreadable event time leads to",
        choices=["null", "raise"],
        default="null",
    ),
    _argument(
        "--restart",
        "redo the tables that an interrupted run had finished",
        action="store_true",
    ),
)
def _refresh(
    lake: Lake,
    events: str,
    catalog: str,
    keys: str | None,
    restart: bool,
    **options: Any,
) -> DataFrame:
    """Rebuild Bronze, the product table, Silver and Gold from landed files."""
    tables = refresh_layers(
        lake,
        events,
        catalog,
        payload_schema=_PAYLOADS.get(keys),
        resume=not restart,
        **options,
    )
    schema = "table string, version_no bigint, row_count bigint, reused boolean"
    return create_small_dataframe(
        lake.spark, [astuple(table) for table in tables], schema
    )


@_command("load", _argument("feed", "the kind of files", choices=_LOADERS), _FOLDER)
def _load(lake: Lake, feed: str, folder: str) -> DataFrame:
    """Load a feed into the Bronze layer. For the events feed, only new files are appended."""
    return _LOADERS[feed](lake, folder).history()


@_command(
    "import",
    _argument("path", "a CSV file with a header, or a folder of them"),
    _TABLE,
    _argument(
        "schema", "the columns by position, such as 'id string, price decimal(18,2)'"
    ),
    _SEPARATOR,
    _argument(
        "--quoting", "how to read quotes", choices=["raw", "rfc4180"], default="rfc4180"
    ),
)
def _import(
    lake: Lake, path: str, table: str, schema: str, **options: Any
) -> DataFrame:
    """Overwrite a table with data from CSV files."""
    return load_csv_table(lake, path, table, schema, **options).read()


@_command(
    "export",
    _TABLE,
    _argument("folder", "a folder that doesn't exist yet"),
    _VERSION,
    _SEPARATOR,
)
def _export(
    lake: Lake, table: str, folder: str, version: int | None, sep: str
) -> DataFrame:
    """Export a table to CSV and show the schema needed to import it."""
    write_csv(lake.table(table).read(version), folder, sep)
    return lake.table(table).describe(version)


@_command(
    "catch-up",
    _argument(
        "raw_events", "a Parquet folder of raw events, in place of Bronze", nargs="?"
    ),
    _KEYS,
)
def _catch_up(lake: Lake, raw_events: str | None, keys: str | None) -> DataFrame:
    """Load new Bronze rows or pending monthly batches of raw events into Silver, then update Gold."""
    if raw_events is None:
        return propagate_bronze_appends(lake, _PAYLOADS.get(keys)).history()
    catch_up_silver(
        lake.table(SILVER_TABLE),
        _read_raw_events(lake, raw_events),
        _PAYLOADS.get(keys),
    )
    return update_gold(lake).history()


@_command("checked-catch-up", _RAW_EVENTS, _KEYS)
def _checked_catch_up(lake: Lake, raw_events: str, keys: str | None) -> DataFrame:
    """Load pending monthly batches of raw events through to Gold, quarantining invalid rows."""
    catch_up_with_validation(
        lake, _read_raw_events(lake, raw_events), _PAYLOADS.get(keys)
    )
    return _tables(lake)


@_command(
    "withdraw",
    _argument("kind", "what the deliveries are", choices=["days", "files"]),
    _argument(
        "deliveries",
        "UTC landing days of raw events, such as 2025-01-31, or names of event files",
        nargs="+",
    ),
)
def _withdraw(lake: Lake, kind: str, deliveries: list[str]) -> DataFrame:
    """Remove bad deliveries from Bronze, Silver and Gold."""
    if kind == "days":
        withdraw_deliveries(lake, [date.fromisoformat(day) for day in deliveries])
    else:
        withdraw_files(lake, deliveries)
    return _tables(lake)


@_command(
    "stream",
    _RAW_EVENTS,
    _argument("jobs", "what to keep current", nargs="+", choices=_STREAMS),
    _EVERY,
    _KEYS,
)
def _stream(
    lake: Lake, raw_events: str, jobs: list[str], every: str | None, keys: str | None
) -> DataFrame:
    """Run streaming jobs that update tables as raw events arrive."""
    if {"layers", "checked-layers"} <= set(jobs):
        raise ValueError("layers and checked-layers write the same tables; choose one")
    raw_df = read_parquet_stream(lake.spark, raw_events, RAW_EVENTS)
    queries = [
        _STREAMS[job](lake, raw_df, every, _PAYLOADS.get(keys))
        for job in dict.fromkeys(jobs)
    ]
    if "funnel" in jobs:
        queries.append(live.start_untimely_events(lake, raw_df, every))
    await_streams(*queries)
    return _tables(lake)


@_command(
    "watch",
    _argument("feed", "the kind of files", choices=[*_WATCHERS, "updates"]),
    _FOLDER,
    _EVERY,
)
def _watch(lake: Lake, feed: str, folder: str, every: str | None) -> DataFrame:
    """Watch a folder to load event CSV into Bronze or all layers, score app JSON, or merge Parquet catalog changes."""
    if feed == "updates":
        await_streams(
            layers.start_product_merge(
                lake, read_parquet_stream(lake.spark, folder, PRODUCT_UPDATES), every
            )
        )
    else:
        await_streams(_WATCHERS[feed](lake, folder, every=every))
    return _tables(lake)


@_command("merge", _argument("updates", "a Parquet folder of catalog changes"))
def _merge(lake: Lake, updates: str) -> DataFrame:
    """Merge catalog changes into the product table, then update Gold if it exists."""
    merge_batches(
        lake.table(PRODUCT_TABLE),
        lake.spark.read.schema(PRODUCT_UPDATES).parquet(updates),
    )
    return _refresh_after_catalog_change(lake)


@_command(
    "delist", _argument("catalog", "the landing folder of a full export of the catalog")
)
def _delist(lake: Lake, catalog: str) -> DataFrame:
    """Delete products missing from a full catalog export, then update Gold if it exists."""
    delist_products(
        lake.table(PRODUCT_TABLE), CATALOG_CSV.read(lake.spark.read, catalog)
    )
    return _refresh_after_catalog_change(lake)


def _refresh_after_catalog_change(lake: Lake) -> DataFrame:
    if lake.table(GOLD_TABLE).exists():
        update_gold(lake)
    return lake.table(PRODUCT_TABLE).history()


@_command("audit", _argument("feed", "the kind of files", choices=_CSV_FEEDS), _FOLDER)
def _audit(lake: Lake, feed: str, folder: str) -> DataFrame:
    """Validate landed CSV files against their declared layout."""
    return audit_files(archive_lines(lake.spark, folder), _CSV_FEEDS[feed]).orderBy(
        "file_name"
    )


@_command("reconcile")
def _reconcile(lake: Lake) -> DataFrame:
    """Reconcile rows across the stored tables from Bronze to Gold."""
    table_names = BRONZE_TABLE, SILVER_TABLE, PRODUCT_TABLE, GOLD_TABLE
    return reconcile_load(*[lake.table(name).read() for name in table_names])


@_command("tables")
def _tables(lake: Lake) -> DataFrame:
    """List tables with their current version and row count."""
    versions = {table.name: table.version() for table in lake.tables()}
    rows = [
        (name, version.version_no, version.row_count)
        for name, version in versions.items()
    ]
    return create_small_dataframe(
        lake.spark, rows, "table string, version_no bigint, row_count bigint"
    )


@_command("show", _TABLE, _VERSION)
def _show(lake: Lake, table: str, version: int | None) -> DataFrame:
    """Preview a table."""
    return lake.table(table).read(version)


@_command("describe", _TABLE, _VERSION)
def _describe(lake: Lake, table: str, version: int | None) -> DataFrame:
    """List a table's columns and types."""
    return lake.table(table).describe(version)


@_command(
    "profile",
    _TABLE,
    _VERSION,
    _argument("--exact", "exact quartiles, of numbers only", action="store_true"),
)
def _profile(lake: Lake, table: str, version: int | None, exact: bool) -> DataFrame:
    """Show column statistics for a table."""
    return (exact_profile if exact else profile)(lake.table(table).read(version))


@_command("history", _TABLE)
def _history(lake: Lake, table: str) -> DataFrame:
    """List a table's writes, newest first."""
    return lake.table(table).history()


@_command(
    "diff",
    _TABLE,
    _argument("old", "the earlier version", type=int),
    _argument("new", "the later version", type=int),
    _argument("keys", "the columns that identify a row", nargs="+"),
)
def _diff(lake: Lake, table: str, old: int, new: int, keys: list[str]) -> DataFrame:
    """Show which keys and columns changed between two versions."""
    return lake.table(table).diff(old, new, keys)


@_command(
    "restore", _TABLE, _argument("version", "the version to bring back", type=int)
)
def _restore(lake: Lake, table: str, version: int) -> DataFrame:
    """Restore a table to an earlier version."""
    lake.table(table).restore(version)
    return lake.table(table).history()


@_command(
    "heal",
    _argument("--baseline", "a version that is known to be good", type=int, default=0),
)
def _heal(lake: Lake, baseline: int) -> DataFrame:
    """Check the product table's versions and restore the last healthy one."""
    return recovery.restore_last_healthy(lake.table(PRODUCT_TABLE), baseline).orderBy(
        "version_no"
    )


@_command("compact", _TABLE)
def _compact(lake: Lake, table: str) -> DataFrame:
    """Compact the small files left by repeated appends."""
    lake.table(table).compact()
    return lake.table(table).history()


def _save_result(
    lake: Lake, df: DataFrame, into: str | None, **parameters: str
) -> DataFrame:
    if into is None:
        return df
    lake.table(into).replace(df, **parameters)
    return lake.table(into).read()


@_command(
    "sql",
    _argument("text", "a query over the tables"),
    _argument(
        "--at",
        "let IDENTIFIER(:NAME) stand for an earlier version of a table",
        nargs=3,
        metavar=("NAME", "TABLE", "VERSION"),
        action="append",
        default=[],
    ),
    _INTO,
)
def _sql(lake: Lake, text: str, at: list[list[str]], into: str | None) -> DataFrame:
    """Run SQL over the lake's tables."""
    lake.publish()
    snapshots = {
        name: lake.table(table).read(int(version)) for name, table, version in at
    }
    return _save_result(lake, lake.sql(text, **snapshots), into, sql=text)


@_command(
    "report",
    _argument("name", f"one of: {', '.join(REPORTS)}", choices=REPORTS, metavar="name"),
    _INTO,
)
def _report(lake: Lake, name: str, into: str | None) -> DataFrame:
    """Run a report on data quality, shoppers, revenue or the model."""
    return _save_result(lake, run_report(lake, name), into, report=name)


@_command(
    "train",
    _argument(
        "--tune", "choose size and depth by cross-validation", action="store_true"
    ),
)
def _train(lake: Lake, tune: bool) -> DataFrame:
    """Train a random forest on Gold, save it and show evaluation metrics."""
    if tune:
        return tune_forest(lake).read()
    version = lake.table(GOLD_TABLE).version().version_no
    labelled_df = build_training_set(lake.table(GOLD_TABLE).read(version))
    return evaluate(train_and_score(lake, labelled_df, gold_version=version).read())


@_command(
    "backtest",
    _argument(
        "cutoffs",
        "days such as 2025-02-01; the forest learns at the first",
        nargs="+",
        type=date.fromisoformat,
    ),
    _argument("--days", "how far ahead to predict", type=int, default=HORIZON.days),
)
def _backtest(lake: Lake, cutoffs: list[date], days: int) -> DataFrame:
    """Backtest electronics purchase predictions based on shopper history and show metrics for each cutoff."""
    run_backtest(lake, cutoffs, timedelta(days=days))
    return lake.table(BACKTEST_METRICS_TABLE).read().orderBy("cutoff_date")


@_command(
    "score",
    _TABLE,
    _argument("--model-version", "a saved forest other than the latest", type=int),
)
def _score(lake: Lake, table: str, model_version: int | None) -> DataFrame:
    """Score a table with a saved random forest and store the predictions."""
    return score_new_rows(lake, lake.table(table).read(), model_version).read()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartlake", description="Run a job on a lake of shop events."
    )
    parser.add_argument("--lake", required=True, help="the lake's root folder")
    parser.add_argument(
        "--prefix", default="", help="put before the layers' names in the catalog"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="command", required=True
    )
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result and return the exit status."""
    options = vars(_parser().parse_args(argv))
    handler, root, prefix, num_rows = (
        options.pop(name) for name in ("run", "lake", "prefix", "rows")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    try:
        handler(Lake(build_session(), root, prefix=prefix), **options).show(
            num_rows, truncate=60
        )
    except (AnalysisException, FileNotFoundError, LookupError, ValueError) as exc:
        print(f"cartlake: {exc}", file=sys.stderr)
        return 1
    return 0
