"""URL allowlist and blocklist filtering using a broadcast trie over reversed host labels and path segments.

A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest match wins, counting
the characters of the rule's host and path. Ties are broken by the longer host, and then by block over allow.

Edge cases: a URL that is null or has no ``://`` has an empty host and path. A rule's null host or path is treated as
empty, and an empty host matches every URL. URLs are never truncated, duplicate rows and rules are allowed, and without
rules every URL gets the default verdict. Input columns with the same names as the added ones are overwritten.
"""

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract,
    translate,
)

from cartlake.llm.frames import iter_bounded_batches, unique_column_name, store

VERDICTS = ("allow", "block")
MAX_TRIE_BYTES = 256 * 2**20

_BYTES_PER_NODE = 300
_MATCH_SCHEMA = "struct<length: int, host_length: int, verdict: string, rule: string>"
# Sentinel keys stored alongside a node's children. They cannot collide with a host label or path segment.
_PATHS, _ENDINGS = 0, 1


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to a ``/``, ``?`` or ``#``."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to a ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _build_trie(rules: Iterable[Row]) -> dict:
    """Build a trie of nested dicts. A rule's last path segment is matched as a prefix, so it is indexed by length."""
    root: dict = {}
    for host, path, verdict in rules:
        if verdict not in VERDICTS:
            raise ValueError(
                f"the rule for {host}{path} must allow or block, not {verdict!r}"
            )
        *segments, last_segment = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".") if host else []),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        node[last_segment] = max(
            node.get(last_segment, ()),
            (len(host + path), len(host), verdict, host + path),
        )
    return root


def _walk_trie(node: dict | None, keys: Iterable[str]) -> Iterator[tuple[dict, str]]:
    """Traverse the trie along ``keys``, yielding each node with the next key to look up in it."""
    for key in keys:
        if node is None:
            return
        yield node, key
        node = node.get(key)


def _find_longest_match(trie: dict, host: str, path: str) -> tuple | None:
    segments = path.split("/")
    matches = (
        rules_by_prefix[segment[:length]]
        for host_node, _ in _walk_trie(trie, [*reversed(host.split(".")), ""])
        for path_node, segment in _walk_trie(host_node.get(_PATHS), segments)
        for length, rules_by_prefix in path_node.get(_ENDINGS, {}).items()
        if segment[:length] in rules_by_prefix
    )
    return max(matches, default=None)


def _match_rules(rules: list[Row], pages: DataFrame) -> Column:
    trie = pages.sparkSession.sparkContext.broadcast(_build_trie(rules))
    fields = {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }

    @arrow_udf(_MATCH_SCHEMA)
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        return pa.array(
            [_find_longest_match(trie.value, host, path) for host, path in urls],
            pa.struct(fields),
        )

    return match("host", "path")


def _estimate_trie_bytes(rule: Row) -> int:
    return 2 * len(rule.host + rule.path) + _BYTES_PER_NODE * (
        rule.host.count(".") + rule.path.count("/") + 4
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule`` or null, and the ``verdict``.

    ``rules`` must have ``host``, ``path`` and ``verdict`` columns. The pages aren't shuffled. Each trie is limited to
    about ``trie_bytes`` of memory: larger rule sets are split into several tries, which are applied sequentially.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    rules = rules.fillna("", ["host", "path"]).select(
        _ascii_lower(col("host")).alias("host"), "path", "verdict"
    )
    match_col = unique_column_name(pages, "best")
    url = col("url")
    pages = pages.withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            match_col: lit(None).cast(_MATCH_SCHEMA),
        }
    )
    for i, rule_batch in enumerate(
        iter_bounded_batches(rules, _estimate_trie_bytes, trie_bytes)
    ):
        # Materialize the earlier passes so that their tries aren't in memory at the same time.
        pages = (store(pages) if i else pages).withColumn(
            match_col, greatest(match_col, _match_rules(rule_batch, pages))
        )
    verdict = coalesce(col(match_col)["verdict"], lit(default))
    return pages.withColumns({"rule": col(match_col)["rule"], "verdict": verdict}).drop(
        match_col
    )
