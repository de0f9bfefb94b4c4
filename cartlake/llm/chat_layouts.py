"""Normalize chat records with mixed layouts into canonical turns using schema fingerprints.

Each record is a JSON object. Its sorted field paths, such as ``messages[].role``, are hashed into a fingerprint, which
maps to the first layout whose required fields are all present. A layout only declares the paths of roles and texts;
it is compiled into SQL expressions, so no shuffle is needed.

Edge cases: records that are null, match no layout or are rejected by Spark's JSON parser (e.g. for a duplicate key)
are kept with null ``layout`` and ``turns``. A null field still counts as present, and a null role or text becomes an
empty string. Long texts are not truncated, and duplicate rows are converted independently. Input columns with the
same names as the output columns are overwritten.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    nullif,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from cartlake.llm.frames import unique_column_name
from cartlake.operators.rows import compute_once


def _get_variant_field(variant: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(variant, f"$.{path}", data_type)


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class Field:
    """Maps a text field to one turn with a fixed role. A non-empty ``addition`` is appended after a blank line."""

    role: str
    path: str
    addition: str | None = None
    is_optional: bool = False

    @property
    def required(self) -> set[str]:
        return set() if self.is_optional else {self.path}

    def turns(self, record: Column) -> Column:
        text = _get_variant_field(record, self.path)
        extra_texts = (
            [nullif(_get_variant_field(record, self.addition), lit(""))]
            if self.addition
            else []
        )
        turns = array(_make_turn(lit(self.role), concat_ws("\n\n", text, *extra_texts)))
        return when(text.isNotNull(), turns) if self.is_optional else turns


@dataclass(frozen=True)
class Messages:
    """Maps each array element to a turn. If ``part`` is set, the text is an array of objects with that field."""

    path: str
    role: str
    text: str
    part: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> set[str]:
        return {
            f"{self.path}[].{self.role}",
            f"{self.path}[].{self.text}" + (f"[].{self.part}" if self.part else ""),
        }

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            text = _get_variant_field(message, self.text)
            if self.part:
                parts = transform(
                    _get_variant_field(message, self.text, "array<variant>"),
                    lambda part: _get_variant_field(part, self.part),
                )
                text = coalesce(array_join(parts, ""), text)
            return _make_turn(
                coalesce(
                    *[when(role == old, new) for old, new in self.role_names.items()],
                    role,
                ),
                text,
            )

        return transform(
            _get_variant_field(record, self.path, "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Exchanges:
    """Maps chat history, an optional array of [user, assistant] pairs, to turns."""

    path: str
    required = frozenset()

    def turns(self, record: Column) -> Column:
        def to_turns(pair: Column) -> Column:
            return array(
                _make_turn(lit("user"), get(pair, 0)),
                _make_turn(lit("assistant"), get(pair, 1)),
            )

        return flatten(
            transform(
                _get_variant_field(record, self.path, "array<array<string>>"), to_turns
            )
        )


Layout = Sequence[Field | Messages | Exchanges]

_SYSTEM = Field("system", "system", is_optional=True)

# Common layouts in public instruction datasets. Order matters: the first match is used.
LAYOUTS: dict[str, Layout] = {
    "message_parts": [_SYSTEM, Messages("messages", "role", "content", part="text")],
    "messages": [_SYSTEM, Messages("messages", "role", "content")],
    "speakers": [
        _SYSTEM,
        Messages(
            "conversations",
            "from",
            "value",
            role_names={"human": "user", "gpt": "assistant"},
        ),
    ],
    "instruction": [
        _SYSTEM,
        Exchanges("history"),
        Field("user", "instruction", "input"),
        Field("assistant", "output"),
    ],
    "prompt_completion": [
        _SYSTEM,
        Field("user", "prompt"),
        Field("assistant", "completion"),
    ],
    "prompt_response": [
        _SYSTEM,
        Exchanges("history"),
        Field("user", "prompt"),
        Field("assistant", "response"),
    ],
    "question_answer": [
        _SYSTEM,
        Field("user", "question", "context"),
        Field("assistant", "answer"),
    ],
}


def _leaf_paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for key, child in value.items():
            escaped_key = key.replace(".", r"\.").replace("[", r"\[")
            yield from _leaf_paths(
                child, f"{path}.{escaped_key}" if path else escaped_key
            )
    elif isinstance(value, list):
        for child in value:
            yield from _leaf_paths(child, f"{path}[]")
    else:
        yield path


def field_paths(record: str | None) -> list[str]:
    """Return the sorted, distinct leaf paths of a JSON string, or an empty list if it can't be parsed."""
    try:
        return sorted(set(_leaf_paths(json.loads(record or "{}"), "")))
    except (ValueError, RecursionError):
        return []


def _detect_record_shape(record: Column, layouts: Mapping[str, Layout]) -> Column:
    required_paths = {
        name: set().union(*(source.required for source in layout))
        for name, layout in layouts.items()
    }

    @arrow_udf("struct<fingerprint: string, layout: string>")
    def detect_shape(records: pa.Array) -> pa.Array:
        layout_cache: dict[str, str | None] = {}
        shapes = []
        for text in records:
            paths = field_paths(text.as_py())
            fingerprint = hashlib.blake2b(
                json.dumps(paths).encode(), digest_size=12
            ).hexdigest()
            if fingerprint not in layout_cache:
                layout_cache[fingerprint] = next(
                    (
                        name
                        for name, required in required_paths.items()
                        if required.issubset(paths)
                    ),
                    None,
                )
            shapes.append((fingerprint, layout_cache[fingerprint]))
        return pa.array(
            shapes, pa.struct({"fingerprint": pa.string(), "layout": pa.string()})
        )

    return detect_shape(record)


def canonical_turns(
    records_df: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns``, an array of (role, text), derived from the JSON ``record`` column.

    To find missing layout mappings, count the rows with a null layout by fingerprint.
    """
    shape_col = unique_column_name(records_df, "shape")
    parsed_col = unique_column_name(records_df, "parsed")
    with_shape_df = records_df.withColumn(
        shape_col, _detect_record_shape(col("record"), layouts)
    )

    def extract_turns(layout: Layout) -> Column:
        return concat(
            *[coalesce(source.turns(col(parsed_col)), array()) for source in layout]
        )

    matched_layout = when(col(parsed_col).isNotNull(), col(shape_col)["layout"])
    turns = coalesce(
        *[
            when(matched_layout == name, extract_turns(layout))
            for name, layout in layouts.items()
        ]
    )
    output_cols = {
        "fingerprint": col(shape_col)["fingerprint"],
        "layout": matched_layout,
        "turns": turns,
    }
    return (
        compute_once(with_shape_df, parsed_col, try_parse_json("record"))
        .withColumns(output_cols)
        .drop(shape_col, parsed_col)
    )
