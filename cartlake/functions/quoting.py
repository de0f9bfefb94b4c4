"""CSV quoting helpers for removing quotes left by a reader and splitting lines with quoted fields."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    transform,
    trim,
    when,
)

QUOTE = '"'


def strip_outer_quotes(text: Column) -> Column:
    """Strip one leading and one trailing double quote, even if only one of them is present."""
    leading = text.startswith(QUOTE).cast("int")
    trailing = text.endswith(QUOTE).cast("int")
    # Slice by bytes to avoid the string scan that a regex or a character-based substring requires.
    return (
        text.cast("binary")
        .substr(leading + 1, octet_length(text) - leading - trailing)
        .cast("string")
    )


def collapse_quotes(text: Column) -> Column:
    """Replace each pair of double quotes with one."""
    return replace(text, lit(QUOTE * 2), lit(QUOTE))


def clean_payload(text: Column) -> Column:
    """Remove CSV quoting from a JSON payload: trim spaces, strip outer quotes and unescape doubled quotes.

    The steps are unconditional, so they corrupt already unescaped JSON that contains an empty string.
    """
    return collapse_quotes(strip_outer_quotes(trim(text)))


def csv_quote(text: Column) -> Column:
    """Quote and escape a string as a CSV field. This is the inverse of ``clean_payload``."""
    return concat(lit(QUOTE), replace(text, lit(QUOTE), lit(QUOTE * 2)), lit(QUOTE))


def is_blank(line: Column) -> Column:
    """Check whether a line contains only whitespace and control characters. File readers skip such lines."""
    return ~line.rlike(r"[^\x00-\x20]")


def _field_pattern(separator: str) -> str:
    """Build a regex matching up to the next unquoted separator. An unclosed quote extends to the end of the line."""
    return f'(?:[^{re.escape(separator)}"]++|"[^"]*+"?)*+'


def field_count(line: Column, separator: str) -> Column:
    """Count the fields in a line, ignoring separators inside quotes."""
    return (
        regexp_count(line, lit(rf"\G{_field_pattern(separator)}{re.escape(separator)}"))
        + 1
    )


def split_fields(line: Column, separator: str) -> Column:
    """Split a line on unquoted separators and strip the enclosing quotes from quoted fields."""
    pattern = f"{re.escape(separator)}({_field_pattern(separator)})"
    fields = regexp_extract_all(concat(lit(separator), line), lit(pattern), 1)

    def unquote(text: Column) -> Column:
        is_quoted = text.startswith(QUOTE) & text.endswith(QUOTE) & (text != QUOTE)
        return when(is_quoted, strip_outer_quotes(text)).otherwise(text)

    return transform(fields, unquote)
