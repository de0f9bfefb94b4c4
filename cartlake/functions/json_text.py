"""Strict JSON parsing against a declared schema."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    octet_length,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cartlake.schemas import PAYLOAD, make_schema, json_keys

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = StructField("_end_of_text", LongType())
_IGNORED_FIELD = StructField("_passed_over", StringType())


def _wrap_with_sentinels(text: Column) -> Column:
    """Wrap the text in a JSON array between two sentinels, which hold its hash so the input cannot forge them.

    Plain ``from_json`` ignores anything after the first value and returns the same result for malformed JSON and
    ``{}``. The text is a single value if and only if the parsed array has three elements and both sentinels.
    """
    sentinel = concat(
        lit(f'{{"{_SENTINEL_FIELD.name}":'), xxhash64(text).cast("string"), lit("}")
    )
    return concat(lit("["), sentinel, lit(","), text, lit(","), sentinel, lit("]"))


def _has_valid_sentinels(elements: Column, text: Column) -> Column:
    hashes = elements[_SENTINEL_FIELD.name]
    return (
        (size(hashes) == 3)
        & (get(hashes, 0) == get(hashes, 2))
        & (get(hashes, 0) == xxhash64(text))
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object, without converting its values."""

    def validate(text: Column) -> Column:
        elements = from_json(
            _wrap_with_sentinels(text),
            ArrayType(StructType([_SENTINEL_FIELD])),
            _STRICT_JSON_OPTIONS,
        )
        return _evaluate_once(
            elements,
            lambda parsed: _has_valid_sentinels(parsed, text)
            & get(parsed, 1).isNotNull(),
        )

    return _evaluate_once(text, validate).eqNullSafe(True)


def _is_flat_object(text: Column) -> Column:
    """Check that the text starts with ``{`` and its only ``}`` is the last byte, ruling out trailing content."""
    without_last_byte = (
        text.cast("binary").substr(lit(1), octet_length(text) - 1).cast("string")
    )
    return text.startswith("{") & text.endswith("}") & ~without_last_byte.contains("}")


def _parse_flat(text: Column, schema: StructType) -> Column:
    """Parse the text directly, falling back to a separate syntax check unless it parses cleanly as a flat object."""
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": _IGNORED_FIELD.name}

    def extract_if_valid(parsed: Column) -> Column:
        is_valid_flat = parsed[_IGNORED_FIELD.name].isNull() & _is_flat_object(text)
        return when(
            is_valid_flat | is_object(text), parsed.dropFields(_IGNORED_FIELD.name)
        )

    return _evaluate_once(
        from_json(text, StructType([*schema, _IGNORED_FIELD]), options),
        extract_if_valid,
    )


def _parse_nested(text: Column, schema: StructType) -> Column:
    """Parse the text between sentinels. This is slower, but finds the end of a nested object in the same pass."""
    envelope_schema = make_schema(
        elements=ArrayType(StructType([*schema, _SENTINEL_FIELD])),
        passed_over=StringType(),
    )
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "passed_over"}

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = _has_valid_sentinels(parsed["elements"], text) & (
            parsed["passed_over"].isNull() | is_object(text)
        )
        return when(is_valid, parsed["elements"][1].dropFields(_SENTINEL_FIELD.name))

    wrapped = concat(lit('{"elements":'), _wrap_with_sentinels(text), lit("}"))
    return _evaluate_once(
        from_json(wrapped, envelope_schema, options), extract_if_valid
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse exactly one well-formed JSON object, returning null for any other input.

    Keys are case-sensitive, and keys not in the schema are ignored. A missing key or a type mismatch
    sets only that field to null.

    Spark skips malformed syntax inside a declared field the same way it skips a type mismatch. The few records
    flagged as corrupt are therefore parsed again to validate just their syntax.
    """
    parse = (
        _parse_flat
        if all(isinstance(field.dataType, AtomicType) for field in schema)
        else _parse_nested
    )
    return _evaluate_once(text, lambda text: parse(text, schema))


def parse_payload(text: Column, schema: StructType = PAYLOAD) -> Column:
    """Parse a cleaned event payload into a typed struct, or return null if it is not a JSON object."""
    source_schema = make_schema(
        **{key: schema[name].dataType for name, key in json_keys(schema).items()}
    )
    return parse_object(text, source_schema).cast(
        make_schema(**{field.name: field.dataType for field in schema})
    )


def object_keys(text: Column) -> Column:
    """Return the top-level keys as written, or null if the text is not a JSON object."""
    return when(is_object(text), json_object_keys(text))
