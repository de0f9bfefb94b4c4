"""Streaming jobs for the medallion layers, stateless except for offsets. See ``start_table_sink`` for ``every``."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartlake.catalog.updates import merge_updates
from cartlake.plans.bronze import (
    BRONZE_TABLE,
    FILE_LEDGER_TABLE,
    PRODUCT_TABLE,
    append_unless_loaded,
    claim_new_files,
    load_claimed_files,
    read_event_files,
)
from cartlake.plans.gold import update_gold
from cartlake.plans.incremental import add_delivery
from cartlake.plans.refresh import propagate_bronze_appends
from cartlake.plans.silver import SILVER_TABLE, resolve_payload_schema
from cartlake.propensity.models import load_model, score
from cartlake.quality.checked_loads import load_validated_delivery
from cartlake.sources.feeds import read_app_lines, select_valid_records
from cartlake.sources.files import Quoting, list_files
from cartlake.streaming.sink import append_to_table, start_table_sink
from cartlake.tables import Lake

LIVE_SCORES_TABLE = "gold.app_event_scores"


def start_bronze_stream(
    lake: Lake, folder: str, quoting: Quoting | None = None, every: str | None = None
) -> StreamingQuery:
    """Append each event CSV file that lands in a folder to Bronze, skipping files that are already ingested."""
    bronze = lake.table(BRONZE_TABLE)
    events_df = read_event_files(
        lake.spark.readStream, folder, quoting or bronze.mark("quoting", "raw")
    )
    bronze.create(events_df.schema)
    return start_table_sink(
        lake, events_df, bronze, partial(append_unless_loaded, lake), every=every
    )


def start_layers_from_files(
    lake: Lake, folder: str, every: str | None = None
) -> StreamingQuery:
    """Process new event CSV files in a folder through Bronze, Silver and Gold, resuming from previous loads.

    Only the file listing is streamed, so files already ingested by a full or incremental load are never reopened.
    """

    def update_layers() -> None:
        load_claimed_files(lake, source=folder).compact_small_parts()
        propagate_bronze_appends(lake)
        lake.table(SILVER_TABLE).compact_small_parts()

    files_df = list_files(lake.spark.readStream, folder)
    claim_files = partial(claim_new_files, lake, source=folder)
    return start_table_sink(
        lake,
        files_df,
        lake.table(FILE_LEDGER_TABLE),
        claim_files,
        every=every,
        then=update_layers,
    )


def start_silver_stream(
    lake: Lake,
    raw: DataFrame,
    every: str | None = None,
    payload_schema: StructType | None = None,
) -> StreamingQuery:
    """Deduplicate a stream of raw events and append the new records to Silver.

    Duplicates can arrive arbitrarily late and late records must not be dropped, so no watermark could bound
    the state of a streaming deduplication. Records are deduplicated against the digests stored in Silver instead.
    """
    silver = lake.table(SILVER_TABLE)
    commit = partial(
        add_delivery,
        silver,
        payload_schema=resolve_payload_schema(silver, payload_schema),
    )
    return start_table_sink(lake, raw, silver, commit, every=every)


def start_silver_and_gold_stream(
    lake: Lake,
    raw: DataFrame,
    every: str | None = None,
    payload_schema: StructType | None = None,
) -> StreamingQuery:
    """Like ``start_silver_stream``, but also update Gold after each micro-batch.

    Gold is updated from Silver's versions rather than the stream, so stopping between the two writes loses no data.
    """
    silver = lake.table(SILVER_TABLE)
    commit = partial(
        add_delivery,
        silver,
        payload_schema=resolve_payload_schema(silver, payload_schema),
    )
    return start_table_sink(
        lake, raw, silver, commit, every=every, then=partial(update_gold, lake)
    )


def start_validated_stream(
    lake: Lake,
    raw: DataFrame,
    every: str | None = None,
    payload_schema: StructType | None = None,
) -> StreamingQuery:
    """Like ``start_silver_and_gold_stream``, but quarantine invalid rows instead of writing them to Silver."""
    silver = lake.table(SILVER_TABLE)
    commit = partial(
        load_validated_delivery,
        lake,
        payload_schema=resolve_payload_schema(silver, payload_schema),
    )
    return start_table_sink(
        lake, raw, silver, commit, every=every, then=partial(update_gold, lake)
    )


def start_product_merge(
    lake: Lake, updates_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of catalog changes into the product table as one version."""
    products = lake.table(PRODUCT_TABLE)
    return start_table_sink(
        lake, updates_df, products, partial(merge_updates, products), every=every
    )


def start_scoring(lake: Lake, folder: str, every: str | None = None) -> StreamingQuery:
    """Score the app's JSON events as their files land, using the latest random forest model saved before startup."""
    events_df = select_valid_records(read_app_lines(lake.spark.readStream, folder))
    return append_to_table(
        lake, score(load_model(lake), events_df), LIVE_SCORES_TABLE, every
    )
