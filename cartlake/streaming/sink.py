"""Streaming sinks for versioned tables."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartlake.sources.folders import Folder
from cartlake.tables import Lake, Table
from cartlake.tables.table import Marks


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that land in a folder."""
    return spark.readStream.schema(schema).parquet(folder)


def start_table_sink(
    lake: Lake,
    stream_df: DataFrame,
    table: Table,
    commit: Callable[[DataFrame, Marks], Any],
    *,
    every: str | None = None,
    then: Callable[[], Any] | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``commit``, which must write it with the given marks.

    On restart, Spark replays the in-flight micro-batch. The mark records the last batch ID committed to the table,
    so each batch is applied exactly once. The ``then`` callback runs after every micro-batch, including replays.

    With a trigger interval in ``every``, such as "1 minute", the query runs until stopped. Otherwise it processes
    all available data and terminates, and the next call resumes from its checkpoint in the lake.

    Small parts are compacted between micro-batches, so the query never has to stop for compaction.
    """
    checkpoint = Folder(lake.spark, lake.path("checkpoints", table.name))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so key the mark by the query ID stored in the checkpoint.
        mark_key = f"stream {json.loads(checkpoint.read_text('metadata'))['id']}"
        if table.mark(mark_key, -1) < batch_id:
            commit(batch_df, {mark_key: batch_id})
        else:
            # An already committed batch must still execute so that any streaming state advances.
            batch_df.write.format("noop").mode("overwrite").save()
            table.publish()
        table.compact_small_parts()
        if then:
            then()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.path)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def append_to_table(
    lake: Lake, stream_df: DataFrame, table_name: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that appends to a table, creating the table if it does not exist."""
    table = lake.table(table_name)
    table.create(stream_df.schema)
    return start_table_sink(
        lake,
        stream_df,
        table,
        lambda batch_df, marks: table.append(batch_df, marks=marks),
        every=every,
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for the streaming queries to terminate. If one fails, stop the others."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
