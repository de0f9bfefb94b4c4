"""Bronze layer: ingest raw files into tables without cleaning or deduplication."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cartlake.functions.times import utc_day
from cartlake.sources.feeds import (
    CATALOG_CSV,
    EVENT_CSV,
    LINE_COLUMNS,
    read_app_lines,
    read_tracker_lines,
)
from cartlake.sources.files import (
    SOURCE_URI,
    Paths,
    Quoting,
    Reader,
    run_with_guarded_retry,
    list_files,
    escape_glob_path,
    source_file,
    source_path,
)
from cartlake.tables import Lake, Staged, Table
from cartlake.tables.table import Marks
from cartlake.tables.versions import require_columns

BRONZE_TABLE = "bronze.bronze_events"
PRODUCT_TABLE = "bronze.product_dimension"
APP_TABLE = "bronze.app_events"
TRACKER_TABLE = "bronze.tracker_events"
FILE_LEDGER_TABLE = "bronze._loaded_files"

# Metadata columns that trace a Bronze row to its source file or daily batch of raw events.
FILE_URI = "_file_uri"
LANDING_DAY = "_landing_day"

# Read new files in batches of this size to limit the number of paths held in memory.
FILES_PER_SCAN = 10_000


def read_event_files(
    reader: Reader, path: Paths, quoting: Quoting = "raw", guarded: bool = True
) -> DataFrame:
    """Read event CSV files as Bronze rows, including the ``FILE_URI`` metadata column."""
    return EVENT_CSV.read(
        reader, path, quoting, guarded=guarded, **{FILE_URI: col(SOURCE_URI)}
    )


def _stage_event_files(bronze: Table, path: Paths, quoting: Quoting) -> Staged:
    return run_with_guarded_retry(
        lambda guarded: bronze.stage(
            read_event_files(bronze.spark.read, path, quoting, guarded)
        )
    )


def _get_unledgered_write_marks(lake: Lake) -> Marks:
    """Return the commit marks for a Bronze write whose files were not first claimed in the ledger."""
    bronze = lake.table(BRONZE_TABLE)
    ledger = lake.table(FILE_LEDGER_TABLE)
    last_run = max(table.mark("file_run", 0) for table in (bronze, ledger))
    return {"file_run": last_run + 1, "unlisted_version": bronze.version_count()}


def _sync_ledger(lake: Lake) -> Table:
    """Update and return the file ledger, recording any files from Bronze's latest full load or streaming write."""
    bronze = lake.table(BRONZE_TABLE)
    ledger = lake.table(FILE_LEDGER_TABLE)
    run_no = bronze.mark("file_run", 0)
    version = bronze.mark("unlisted_version")
    if run_no > ledger.mark("file_run", 0):
        was_appended = version > 0 and bronze.version(version).operation == "append"
        if was_appended:
            bronze_df = bronze.read_added(version - 1, version, bookkeeping=True)
        else:
            bronze_df = bronze.read(version, bookkeeping=True)
        ledger_cols = {
            "file_name": source_file(FILE_URI),
            "path": source_path(FILE_URI),
            "run_no": lit(run_no),
        }
        files_df = (
            bronze_df.select(FILE_URI)
            .distinct()
            .withColumns(ledger_cols)
            .drop(FILE_URI)
        )
        (ledger.append if was_appended else ledger.replace)(
            files_df, marks={"file_run": run_no}
        )
    ledger.compact_small_parts()
    return ledger


def build_bronze(
    lake: Lake, folder: str, quoting: Quoting = "raw", marks: Marks | None = None
) -> Table:
    """Overwrite Bronze with the event CSV files in a folder, parsing each line into five string columns."""
    table = lake.table(BRONZE_TABLE)
    marks = _get_unledgered_write_marks(lake) | {"quoting": quoting} | (marks or {})
    table.replace(
        _stage_event_files(table, folder, quoting),
        marks=marks,
        source=folder,
        quoting=quoting,
    )
    return table


def append_unless_loaded(lake: Lake, rows: DataFrame, marks: Marks) -> None:
    """Append rows from ``read_event_files`` to Bronze, skipping files that were already ingested."""
    ledger = _sync_ledger(lake)
    if ledger.exists():
        rows = rows.join(
            ledger.read(), source_path(FILE_URI) == col("path"), "left_anti"
        )
    lake.table(BRONZE_TABLE).append(
        rows, marks=marks | _get_unledgered_write_marks(lake)
    )


def build_products(lake: Lake, folder: str, marks: Marks | None = None) -> Table:
    """Overwrite the product table with the catalog CSV files in a folder and validate the stored schema."""
    table = lake.table(PRODUCT_TABLE)
    staged = run_with_guarded_retry(
        lambda guarded: table.stage(
            CATALOG_CSV.read(lake.spark.read, folder, guarded=guarded)
        )
    )
    table.replace(staged, marks=marks, source=folder)
    require_columns(table.version().schema, CATALOG_CSV.schema, table.name)
    return table


def _load_lines(lake: Lake, name: str, lines: DataFrame, folder: str) -> Table:
    table = lake.table(name)
    staged_valid, staged_invalid = table.stage_split(
        lines.withColumn("line_text", when(~lines.is_record, lines.line_text)),
        col("is_record"),
    )
    lake.table(f"{name}_quarantine").replace(
        staged_invalid.select("file_name", "line_text"), source=folder
    )
    table.replace(
        staged_valid.select(
            *[name for name in lines.columns if name not in LINE_COLUMNS]
        ),
        source=folder,
    )
    return table


def load_app_events(lake: Lake, folder: str) -> Table:
    """Load the app's JSON Lines files as typed rows, writing malformed lines to ``<table>_quarantine``."""
    return _load_lines(lake, APP_TABLE, read_app_lines(lake.spark.read, folder), folder)


def load_tracker_events(lake: Lake, folder: str) -> Table:
    """Load the tracker's log files as typed rows, writing non-record lines to ``<table>_quarantine``."""
    return _load_lines(
        lake, TRACKER_TABLE, read_tracker_lines(lake.spark.read, folder), folder
    )


def claim_new_files(
    lake: Lake, files: DataFrame, marks: Marks | None = None, **parameters: str
) -> None:
    """Record unclaimed files from a ``list_files`` result in the ledger under the next run number."""
    ledger = _sync_ledger(lake)
    if ledger.exists():
        files = files.join(ledger.read().select("path"), "path", "left_anti")
    next_run = ledger.mark("file_run", 0) + 1
    staged = ledger.stage(
        files.select("file_name", "path", lit(next_run).alias("run_no")).hint(
            "rebalance"
        )
    )
    if staged.row_count or not ledger.exists():
        ledger.append(
            staged, marks={"file_run": next_run} | (marks or {}), **parameters
        )


def load_claimed_files(
    lake: Lake, quoting: Quoting | None = None, **parameters: str
) -> Table:
    """Append the files of each pending ledger run to Bronze, recording the run number in the commit marks."""
    bronze = lake.table(BRONZE_TABLE)
    ledger = lake.table(FILE_LEDGER_TABLE)
    quoting, schema = (
        quoting or bronze.mark("quoting", "raw"),
        read_event_files(lake.spark.read, []).schema,
    )
    for run_no in range(bronze.mark("file_run", 0) + 1, ledger.mark("file_run", 0) + 1):
        claimed_files = (
            ledger.read()
            .filter(col("run_no") == run_no)
            .select("path")
            .toLocalIterator()
        )
        path_batches = batched(
            (escape_glob_path(row.path) for row in claimed_files), FILES_PER_SCAN
        )
        parts = [
            part
            for batch in path_batches
            for part in _stage_event_files(bronze, list(batch), quoting).parts
        ]
        bronze.append(Staged(schema, parts), marks={"file_run": run_no}, **parameters)
    return bronze


def append_new_files(lake: Lake, folder: str, quoting: Quoting | None = None) -> Table:
    """Incrementally ingest new event files into Bronze, defaulting to the last full load's quoting mode.

    Each run first claims the new files in the ledger under its run number, then appends their rows to Bronze
    and commits that number. If it fails between the two steps, the next run completes the pending claim, so
    each file is loaded exactly once. Nothing is written if there are no new files.
    """
    claim_new_files(lake, list_files(lake.spark.read, folder), source=folder)
    return load_claimed_files(lake, quoting, source=folder)


def append_raw_events(lake: Lake, raw: DataFrame) -> Table:
    """Append raw events to Bronze, partitioned by the UTC date of ``landed_at``."""
    bronze = lake.table(BRONZE_TABLE)
    bronze.append(
        bronze.stage(raw.withColumn(LANDING_DAY, utc_day("landed_at")), by=LANDING_DAY)
    )
    return bronze


def loaded_files(lake: Lake) -> DataFrame:
    """Return each ingested file with its ``run_no`` and stored row count (``bronze_rows``)."""
    files_df = (
        _sync_ledger(lake)
        .read()
        .groupBy("file_name")
        .agg(F.min("run_no").alias("run_no"))
    )
    bronze_df = lake.table(BRONZE_TABLE).read(bookkeeping=True)
    row_counts_df = bronze_df.groupBy(source_file(FILE_URI).alias("file_name")).agg(
        count("*").alias("bronze_rows")
    )
    return files_df.join(row_counts_df, "file_name", "left").fillna({"bronze_rows": 0})
