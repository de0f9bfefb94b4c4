"""Readers for landed CSV, JSON Lines and log files, all with an explicit schema, and a CSV writer.

Each reader accepts ``spark.read`` or ``spark.readStream``, so batch and streaming jobs share the same parsing. A path
may be a file or a folder, which is searched recursively; batch readers also accept a list of paths.
"""

import re
from collections.abc import Callable
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_xor,
    col,
    from_csv,
    get,
    inline,
    lit,
    nullif,
    replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, IntegralType, StructType, TimestampType

from cartlake.functions.json_text import parse_object
from cartlake.functions.quoting import QUOTE, is_blank
from cartlake.functions.times import to_event_time
from cartlake.operators.rows import column, compute_once

Reader = DataFrameReader | DataStreamReader
Paths = str | list[str]
Quoting = Literal["raw", "rfc4180"]

SOURCE_URI = "_metadata.file_path"

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_ESCAPE_CHARACTERS = {"raw": "\\", "rfc4180": QUOTE}

# The CSV parser fails the whole job if a line exceeds maxColumns, so guarded reads truncate lines at this limit.
_MAX_SEPARATORS = 2**20


def check_quoting(quoting: str) -> None:
    """Raise ``ValueError`` if the quoting mode is not supported."""
    if quoting not in _ESCAPE_CHARACTERS:
        raise ValueError(
            f"quoting must be one of {list(_ESCAPE_CHARACTERS)}, not {quoting!r}"
        )


def _percent_decode(text: Column) -> Column:
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def source_path(uri_col: str = SOURCE_URI) -> Column:
    """Return the decoded full path from a URI column, which defaults to the row's source file."""
    return _percent_decode(col(uri_col))


def source_file(uri_col: str = SOURCE_URI) -> Column:
    """Return the landed file's name from a URI column, which defaults to the row's source file.

    A large file may land as part files under a ``file_name=<name>`` folder, in which case that name is used.
    Per-file reports assume that names are unique within a feed.
    """
    path = col(uri_col)
    partition_prefix = "/file_name="
    partition_value = substring_index(
        substring_index(path, partition_prefix, -1), "/", 1
    )
    # Partition values are decoded twice: they are escaped in the folder name and again in the URI.
    name = when(
        path.contains(partition_prefix), _percent_decode(partition_value)
    ).otherwise(substring_index(path, "/", -1))
    return _percent_decode(name)


def _read_file_listing(reader: Reader, folder: str) -> DataFrame:
    return (
        reader.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(folder)
    )


def list_files(reader: Reader, folder: str) -> DataFrame:
    """List the ``file_name`` and ``path`` of each non-empty file under a folder, without reading its content."""
    return _read_file_listing(reader, folder).select(
        source_file().alias("file_name"), source_path().alias("path")
    )


def fingerprint(spark: SparkSession, folder: str) -> str:
    """Hash the path, length and modification time of the files under a folder, for change detection."""
    files_df = _read_file_listing(spark.read, folder)
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def read_csv(
    reader: Reader,
    path: Paths,
    schema: StructType | str,
    sep: str = ",",
    quoting: Quoting = "raw",
    *,
    guarded: bool = True,
    **metadata_cols: Column,
) -> DataFrame:
    """Read CSV files by column position, skipping blank lines and each file's header, which is not validated.

    Malformed lines are kept: missing, empty and unparseable fields become null, and extra fields are dropped. With
    "raw" quoting, a field containing doubled quotes is kept verbatim and ends at the next separator. With "rfc4180"
    it is unquoted and may contain separators. ``metadata_cols`` adds file metadata columns such as ``source_file()``.

    ``guarded=False`` returns the same rows in a third of the time, but fails on lines over the parser's column limit.
    """
    check_quoting(quoting)
    reader = reader.options(header=True, recursiveFileLookup=True)
    # Make the escape character escape itself; by default the parser would use NUL for that.
    options = {"sep": sep} | dict.fromkeys(
        ["escape", "charToEscapeQuoteEscaping"], _ESCAPE_CHARACTERS[quoting]
    )
    if not guarded:
        return (
            reader.schema(schema)
            .options(**options)
            .csv(path)
            .withColumns(metadata_cols)
        )
    # A separator that cannot occur within a line makes the reader return whole lines while still skipping headers.
    lines_df = (
        reader.schema("line string")
        .options(sep="\r", quote="")
        .csv(path)
        .withColumns(metadata_cols)
    )
    fields = from_csv(
        substring_index("line", sep, _MAX_SEPARATORS),
        schema if isinstance(schema, str) else schema.toDDL(),
        options | {"maxColumns": str(_MAX_SEPARATORS + 1)},
    )
    return lines_df.select(inline(array(fields)), *metadata_cols)


def run_with_guarded_retry[Result](load_fn: Callable[[bool], Result]) -> Result:
    """Run a CSV load unguarded, and retry once in guarded mode if a file fails to read."""
    try:
        return load_fn(False)
    except (Py4JJavaError, PySparkException) as exc:
        if "FAILED_READ_FILE" not in str(exc):
            raise
        return load_fn(True)


def write_csv(
    df: DataFrame, folder: str, sep: str = ",", rows_per_file: int = 0
) -> None:
    """Write a DataFrame to a new folder as UTF-8 CSV files with headers, readable by ``read_csv`` as "rfc4180".

    Line breaks in strings become spaces to keep the files splittable, and empty strings read back as null. All other
    values round-trip, including padding and microseconds. ``rows_per_file`` caps each file's rows; 0 means no limit.
    """
    string_cols = {
        name: translate(column(name), "\r\n", "  ")
        for name, data_type in df.dtypes
        if data_type == "string"
    }
    df.withColumns(string_cols).write.options(
        maxRecordsPerFile=rows_per_file,
        header=True,
        sep=sep,
        escape=QUOTE,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(folder)


def _read_lines(reader: Reader, path: Paths) -> DataFrame:
    lines_df = (
        reader.option("recursiveFileLookup", True)
        .text(path)
        .filter(~is_blank(col("value")))
    )
    return lines_df.select(
        source_file().alias("file_name"), col("value").alias("line_text")
    )


def read_json(reader: Reader, path: Paths, schema: StructType) -> DataFrame:
    """Read JSON Lines files, returning ``file_name``, ``line_text`` and a typed ``record`` per non-blank line.

    The record is null unless the line is exactly one JSON object. Spark's built-in JSON reader would instead
    produce rows from arrays and from the parseable prefix of a truncated line.
    """
    return compute_once(
        _read_lines(reader, path), "record", parse_object(col("line_text"), schema)
    )


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return to_event_time(text)
    if isinstance(data_type, IntegralType):
        text = when(text.rlike(r"\A[+-]?[0-9]+\z"), text)
    return text.try_cast(data_type)


def read_logs(
    reader: Reader,
    path: Paths,
    schema: StructType,
    sep: str = " ",
    null_value: str = "-",
) -> DataFrame:
    """Read delimited log files, returning ``file_name``, ``line_text`` and a typed ``record`` per non-blank line.

    The record is null unless splitting the line on the regex ``sep`` yields one non-empty field per
    schema column. A field that equals ``null_value``, or cannot be cast to its type, is null.
    """
    lines_df = compute_once(
        _read_lines(reader, path), "_fields", split("line_text", sep)
    )
    fields = col("_fields")
    is_well_formed = (size(fields) == len(schema)) & ~array_contains(fields, "")
    values = [
        _cast_text(nullif(get(fields, index), lit(null_value)), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(schema)
    ]
    return compute_once(lines_df, "record", when(is_well_formed, struct(*values))).drop(
        "_fields"
    )
