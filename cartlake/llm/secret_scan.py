"""Finding credentials in text by linking their parts, with SQL functions only.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong candidates are reported wherever
they stand. A weak one, such as a user name, a short password or a URL, is reported only if a complementary part lies
in the same paragraph: a secret needs an identifier or an endpoint, and those need a secret. The parts may be any
distance apart, or overlap as a password in a URL does.

Positions count code points from 0, and ends are exclusive. The span of an assignment is its value, or on request its
whole match, from the keyword on.

Odd input: a null text is empty, and texts of any length are scanned whole. Every row gets a result of its own, so
null and repeated ids are carried along. Columns other than ``doc_id`` and ``text`` play no part.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from cartlake.llm.frames import store


class SecretRule(NamedTuple):
    """A kind of candidate: the leftmost non-overlapping matches of a pattern that ends with its value as group 1."""

    name: str
    role: str
    is_strong: bool
    pattern: str
    value: str = ""
    """What the value must match, too. A match that fails this still uses up its text."""


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_PATTERN = (
    r"(?i:password|passwd|secret|token|api_?key)"
    + _ASSIGNMENT_OPERATOR
    + r"([A-Za-z0-9+/_.=-]+)"
)

# Spans that start together are listed in this order.
SECRET_RULES = (
    SecretRule("assign", "secret", True, _ASSIGNMENT_PATTERN, "^.{12}"),
    SecretRule("access", "identifier", True, r"(AKIA[A-Z0-9]{14,})"),
    SecretRule("hex", "secret", True, r"([0-9a-f]{16,})"),
    SecretRule("short_secret", "secret", False, _ASSIGNMENT_PATTERN, "^.{4,11}$"),
    SecretRule(
        "blob",
        "secret",
        False,
        r"(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{32,}={0,2})",
        "^(?=.*[0-9])(?=.*[A-Z]).*[a-z]",
    ),
    SecretRule(
        "login",
        "identifier",
        False,
        r"(?i:user(?:_?name|_?id)?|login|(?:client|app|key)_?id)"
        + _ASSIGNMENT_OPERATOR
        + r"([A-Za-z0-9@_.-]{3,})",
    ),
    SecretRule(
        "url", "endpoint", False, r"""(?<![a-z+])([a-z][a-z0-9+]{1,15}://[^\s"'<>]+)"""
    ),
    SecretRule(
        "host",
        "endpoint",
        False,
        r"(?i:host(?:name)?|server|endpoint)"
        + _ASSIGNMENT_OPERATOR
        + r"([\w-]+\.[\w.:-]+)",
    ),
)
STRONG_KINDS = [kind.name for kind in SECRET_RULES if kind.is_strong]

_PARAGRAPH_BREAK = SecretRule("break", "break", False, r"(\n[\t\r\x20]*\n)")
_SCAN_RULES = (*SECRET_RULES, _PARAGRAPH_BREAK)
_PATTERNS = list(dict.fromkeys(kind.pattern for kind in _SCAN_RULES))


def _may_match(pattern: str) -> Column:
    """A quick search for a sign that the pattern can't match without."""
    text = col("text")
    if _ASSIGNMENT_OPERATOR in pattern:
        return text.contains(":") | text.contains("=")
    return text.contains("://") if "://" in pattern else lit(True)


def _extract_matches(pattern: str, found: Column, whole_match: bool) -> Column:
    """For each match: how far its end lies past the end of the one before, its span's length, and its kind."""

    def describe(match: Column, gap: Column) -> Column:
        value = regexp_extract(match, pattern, 1)
        kinds = [
            when(value.rlike(kind.value), no)
            for no, kind in enumerate(_SCAN_RULES)
            if kind.pattern == pattern
        ]
        return struct(
            lit(_PATTERNS.index(pattern)).alias("pattern_no"),
            (length(gap) + length(match)).alias("advance"),
            length(match if whole_match else value).alias("length"),
            coalesce(*kinds).alias("kind_no"),
        )

    gaps = F.slice(split("text", pattern), 1, size(found))
    return when(size(found) > 0, zip_with(found, gaps, describe)).otherwise(array())


def _scan(docs: DataFrame, whole_assignments: bool) -> DataFrame:
    """Each row's ``doc_id``, a unique ``row_no`` and its ``matches``, without the text."""
    found = [
        when(_may_match(pattern), regexp_extract_all("text", lit(pattern), 0))
        for pattern in _PATTERNS
    ]
    searched = docs.select("doc_id", "text", array(*found).alias("found"))
    whole = [
        whole_assignments and pattern == _ASSIGNMENT_PATTERN for pattern in _PATTERNS
    ]
    matches = concat(
        *[
            _extract_matches(pattern, col("found")[no], whole[no])
            for no, pattern in enumerate(_PATTERNS)
        ]
    )
    return searched.select(
        "doc_id",
        matches.alias("matches"),
        monotonically_increasing_id().alias("row_no"),
    )


def _get_rule_field(field: str) -> Column:
    return lit([getattr(kind, field) for kind in _SCAN_RULES])[col("kind_no")]


def _candidates(scanned: DataFrame) -> DataFrame:
    """One row per candidate, with its ``start``, its ``end`` and the number of its paragraph as ``scope``."""
    in_pattern = Window.partitionBy("row_no", "pattern_no").orderBy("match_no")
    in_text = Window.partitionBy("row_no").orderBy("start")
    is_break = col("kind_no") == len(SECRET_RULES)
    return (
        scanned.filter(
            exists("matches", lambda match: match["kind_no"] < len(SECRET_RULES))
        )
        .repartition("row_no")
        .select("row_no", posexplode("matches").alias("match_no", "match"))
        .select("row_no", "match_no", "match.*")
        .withColumn("end", F.sum("advance").over(in_pattern))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(is_break).over(in_text))
        .filter(~is_break)
        .select("row_no", "scope", "kind_no", "start", "end")
    )


def _filter_reportable(candidates: DataFrame) -> DataFrame:
    """The strong candidates, and all those of a paragraph that has both a secret and another part.

    Only the roles present in each paragraph matter, so a file of nothing but credentials doesn't pair them all.
    """
    in_scope = Window.partitionBy("row_no", "scope")
    is_secret = _get_rule_field("role") == "secret"
    is_linked = bool_or(is_secret).over(in_scope) & bool_or(~is_secret).over(in_scope)
    return candidates.withColumn("is_linked", is_linked).filter(
        _get_rule_field("is_strong") | col("is_linked")
    )


def find_secrets(docs: DataFrame, *, whole_assignments: bool = False) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (``kind``, ``start``, ``end``) in text order.

    With ``whole_assignments``, the span of an assigned secret starts at its keyword instead of its value.
    """
    scanned = store(_scan(docs, whole_assignments))
    span = struct(_get_rule_field("name").alias("kind"), "start", "end").alias("span")
    reported = (
        _filter_reportable(_candidates(scanned))
        .groupBy("row_no")
        .agg(
            sort_array(collect_set(struct("start", "kind_no", span)))["span"].alias(
                "spans"
            )
        )
    )
    return scanned.join(reported, "row_no", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )
