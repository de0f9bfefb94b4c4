"""Conversion between landed files and an archive table of lines (``file_name``, ``line_no``, ``line_text``)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    floor,
    format_string,
    lit,
    monotonically_increasing_id,
)

from cartlake.functions.quoting import is_blank
from cartlake.operators.joins import join_summary
from cartlake.operators.rows import union_all
from cartlake.session import materialize
from cartlake.sources.files import source_file, source_path

MIN_CHUNK_LINES = 20_000
MAX_CHUNK_LINES = 1_000_000


def lay_out(
    lines: DataFrame,
    folder: str,
    header: str | None = None,
    lines_per_piece: int | None = None,
) -> None:
    """Append archived lines to a landing folder as text files.

    Each file becomes a ``file_name=<name>`` partition of size-limited chunks, so a large file is written in
    parallel. Readers skip the first line of every CSV chunk, so pass ``header`` to prepend it to each
    chunk after the one that contains the file's own header.
    """
    line_count, max_line_no = lines.agg(count("*"), F.max("line_no")).first()
    if lines_per_piece is None:
        target_chunk_lines = line_count // (
            4 * lines.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_piece = min(max(target_chunk_lines, MIN_CHUNK_LINES), MAX_CHUNK_LINES)
    chunk_id = format_string("%09d", floor(col("line_no") / lines_per_piece))
    lines = lines.select("file_name", chunk_id.alias("piece"), "line_no", "line_text")
    if header is not None and line_count and max_line_no >= lines_per_piece:
        non_blank_chunks = (
            lines.filter(~is_blank(col("line_text")))
            .select("file_name", "piece")
            .distinct()
        )
        is_first = col("piece") == F.min("piece").over(Window.partitionBy("file_name"))
        later_chunks = non_blank_chunks.withColumn("is_first", is_first).filter(
            "NOT is_first"
        )
        lines = union_all(
            [
                lines,
                later_chunks.select(
                    "file_name", "piece", lit(header).alias("line_text")
                ),
            ]
        )
    (
        lines.repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file_name", "piece")
        .mode("append")
        .text(folder)
    )


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the files under a folder, including blank lines, numbered from 1 within each file.

    Files are read in parallel blocks. A line's number is its position within its block plus the line counts of
    the preceding blocks.
    """
    block_keys = ["file_name", "path", "block_start"]
    lines = materialize(
        spark.read.text(folder, recursiveFileLookup=True).select(
            source_file().alias("file_name"),
            source_path().alias("path"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("path", "block_start")
    )
    offsets = (
        lines.groupBy(block_keys)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(*block_keys, (cumulative_lines - col("last_serial")).alias("shift"))
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return join_summary(lines, offsets, block_keys).select(
        "file_name", line_no, "line_text"
    )
