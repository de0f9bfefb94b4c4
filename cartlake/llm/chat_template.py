"""Render chat turns as training text with a loss mask, and parse that text back into turns.

A turn is rendered as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Within the text, ``<|``
is escaped by inserting a backslash between the two characters, including where backslashes already separate them.
Text therefore can't open or close a turn, everything else is unchanged, and the escaping is reversible. Roles are
percent-encoded.

Concatenating a conversation's formatted parts equals formatting it whole, so long ones can be formatted in parts.

Edge cases: null ``turns`` produce a null text and mask, and an empty array produces empty ones. A null role or text
becomes an empty string. Texts are never truncated, and duplicate rows are formatted independently. Input columns with
the same names as the output columns are overwritten.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.llm.frames import unique_column_name
from cartlake.operators.rows import compute_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    """Escape special tokens in the text."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(chats_df: DataFrame) -> DataFrame:
    """Add the ``formatted`` text and ``loss_spans`` for each row's ``turns``.

    Each span covers the text of one assistant turn. Offsets are zero-based code points, and ``end`` is exclusive.
    """

    def render_turn(turn: Column) -> Column:
        return struct(
            concat(
                lit(TURN_START), url_encode(coalesce(turn["role"], lit(""))), lit("\n")
            ).alias("head"),
            escape(coalesce(turn["text"], lit(""))).alias("body"),
            turn["role"].eqNullSafe(TRAINED_ROLE).alias("is_trained"),
        )

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["length"] + length(segment["head"])
        end = start + length(segment["body"])
        with_span = concat(
            acc["spans"], array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when(segment["is_trained"], with_span).otherwise(acc["spans"])
        return struct((end + len(TURN_END)).alias("length"), spans.alias("spans"))

    segments_col = unique_column_name(chats_df, "pieces")
    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    texts = transform(
        segments_col,
        lambda segment: concat(segment["head"], segment["body"], lit(TURN_END)),
    )
    output_cols = {
        "formatted": array_join(texts, ""),
        "loss_spans": aggregate(segments_col, initial, accumulate_spans)["spans"],
    }
    return (
        compute_once(chats_df, segments_col, transform("turns", render_turn))
        .withColumns(output_cols)
        .drop(segments_col)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of (role, text) turns."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substr(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _digest_conversations(parts: Iterator[dict]) -> Iterator[dict]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
        for part in conv_parts:
            turns_hash.update(
                "".join(
                    f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
                ).encode()
            )
            loss_hash.update(part["loss"].encode())
            totals["n_turns"] += len(part["turns"])
            totals["loss_chars"] += len(part["loss"])
            totals["formatted_chars"] += part["length"]
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **totals,
        }


def audit_chats(parts_df: DataFrame) -> DataFrame:
    """Parse formatted parts, keyed by (``conv_id``, ``part_no``), and return counts and checksums per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline; ``loss_sha256`` hashes the text in
    the loss spans. Hashing is order-dependent, so a conversation's parts are sorted and streamed one at a time.
    """
    formatted = coalesce("formatted", lit(""))
    parsed_df = parts_df.select(
        "conv_id",
        "part_no",
        parse_turns(formatted).alias("turns"),
        concat_ws("", extract_loss_texts(formatted, col("loss_spans"))).alias("loss"),
        length(formatted).alias("length"),
    )
    schema = StructType.fromDDL(
        f"conv_id {parts_df.schema['conv_id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, 256)
            for batch in batches
            for offset in range(0, len(batch), 256)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for audit_rows in batched(_digest_conversations(rows), 4096):
            yield pa.RecordBatch.from_pylist(list(audit_rows), arrow_schema)

    return (
        parsed_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part_no")
        .mapInArrow(digest_partition, schema)
    )
