"""Spark session setup, the shared working directory, and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These settings only affect performance. Results are the same in any session, regardless of time zone or ANSI mode.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "cartlake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The master and sizing come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


@cache
def _create_local_work_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="cartlake-")).as_uri()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path, accessible to all executors, under the session's checkpoint directory.

    Only a local session may leave the checkpoint directory unset; it falls back to a temporary directory.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = _create_local_work_folder()
    return f"{shared_dir.rstrip('/')}/cartlake-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared working directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps
    column pruning and accurate size statistics.
    """
    folder = new_work_folder(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame of metadata or model parameters without starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], at_most: int = 4
) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order.

    Each job inherits the caller's job group and tags. A failure is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(at_most) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
