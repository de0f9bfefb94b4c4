"""The main pipeline: load landed event and catalog files through Bronze and Silver into Gold."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql.types import StructType

from cartlake.functions.times import OnError
from cartlake.plans.bronze import (
    BRONZE_TABLE,
    PRODUCT_TABLE,
    append_new_files,
    build_bronze,
    build_products,
)
from cartlake.plans.gold import GOLD_TABLE, rebuild_gold, update_gold
from cartlake.plans.incremental import catch_up_from_bronze
from cartlake.plans.silver import (
    SILVER_TABLE,
    deduplicate_records,
    build_payload_schema_mark,
    get_payload_schema,
    flatten_payload,
    with_metadata_columns,
)
from cartlake.schemas import json_keys
from cartlake.session import run_concurrently
from cartlake.sources.files import Quoting, fingerprint
from cartlake.tables import Lake, Table
from cartlake.tables.table import Marks

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshedTable:
    """A table's state after a refresh. ``reused`` means that an interrupted run had already written it."""

    name: str
    version_no: int
    row_count: int
    reused: bool


def refresh_layers(
    lake: Lake,
    events_folder: str,
    catalog_folder: str,
    *,
    payload_schema: StructType | None = None,
    quoting: Quoting = "raw",
    on_error: OnError = "null",
    resume: bool = True,
) -> list[RefreshedTable]:
    """Overwrite Bronze, the product table, Silver and Gold, building each layer from the stored upstream layer.

    Every write checkpoints the run number and its inputs, and a run is complete once Gold records that number.
    A call after an interrupted run therefore resumes it, skipping completed tables whose inputs are
    unchanged. ``resume=False`` always rewrites all four tables.

    The tables include the metadata that incremental and streaming loads need to continue from them. Payloads are
    parsed with Silver's current payload schema unless ``payload_schema`` is given.
    """
    payload_schema = payload_schema or get_payload_schema(lake.table(SILVER_TABLE))
    run_no = lake.table(GOLD_TABLE).mark("refresh", {"run_no": 0})["run_no"] + 1

    def refresh_table(
        name: str, write: Callable[..., Any], **inputs: Any
    ) -> RefreshedTable:
        table = lake.table(name)
        checkpoint = {"run_no": run_no, **inputs}
        reused = resume and table.mark("refresh") == checkpoint
        if reused:
            table.publish()
        else:
            write(marks={"refresh": checkpoint})
        version = table.version()
        log.info(
            "%s holds %d rows at version %d",
            name,
            version.row_count,
            version.version_no,
        )
        return RefreshedTable(name, version.version_no, version.row_count, reused)

    def ingest_files(
        name: str, build: Callable[..., Any], folder: str, **options: Any
    ) -> RefreshedTable:
        return refresh_table(
            name,
            partial(build, lake, folder, **options),
            files=fingerprint(lake.spark, folder),
            **options,
        )

    def write_silver(marks: Marks) -> None:
        records = deduplicate_records(
            lake.table(BRONZE_TABLE).read(bronze.version_no), quoting, on_error
        )
        silver_df = flatten_payload(with_metadata_columns(records), payload_schema)
        marks = (
            marks
            | build_payload_schema_mark(payload_schema)
            | {"bronze_version": bronze.version_no}
        )
        lake.table(SILVER_TABLE).replace(
            silver_df, marks=marks, source=BRONZE_TABLE, on_error=on_error
        )

    bronze, products = run_concurrently(
        lake.spark,
        partial(
            ingest_files, BRONZE_TABLE, build_bronze, events_folder, quoting=quoting
        ),
        partial(ingest_files, PRODUCT_TABLE, build_products, catalog_folder),
    )
    payload_keys = json_keys(payload_schema)
    silver = refresh_table(
        SILVER_TABLE,
        write_silver,
        bronze=bronze.version_no,
        keys=payload_keys,
        on_error=on_error,
    )
    gold = refresh_table(GOLD_TABLE, partial(rebuild_gold, lake))
    return [bronze, products, silver, gold]


def propagate_bronze_appends(
    lake: Lake, payload_schema: StructType | None = None
) -> Table:
    """Propagate newly appended Bronze rows through Silver to Gold, and return the Gold table.

    Each layer checkpoints its position in the upstream layer, so a rerun resumes after an interruption.
    """
    catch_up_from_bronze(
        lake.table(SILVER_TABLE), lake.table(BRONZE_TABLE), payload_schema
    )
    return update_gold(lake)


def catch_up_layers(lake: Lake, events_folder: str) -> Table:
    """Incrementally load new event files through all layers and return Gold. Writes nothing if no files are new."""
    append_new_files(lake, events_folder)
    return propagate_bronze_appends(lake)
