"""Tests for the URL trie against brute-force rule matching."""

import itertools
import random

import pytest
from pyspark.sql.functions import lit

from cartlake.llm.url_filter import apply_url_rules
from cartlake.session import create_small_dataframe
from tests.compare import assert_rows

RULES_SCHEMA = "host string, path string, verdict string"


def brute_force_rule_match(rules, host, path):
    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return max(matches, default=(0, 0, "allow", None))[2:]


@pytest.mark.parametrize("trie_bytes", [2**20, 40_000])
def test_applies_longest_matching_rule_with_single_or_multiple_tries(spark, trie_bytes):
    rng = random.Random(1)
    hosts = [
        "",
        "test",
        "a.test",
        "ba.test",
        "b.a.test",
        "a.test.",
        "a.test:80",
        "other",
    ]
    host_paths = list(
        itertools.product(
            hosts, ["", "/", "/e", "/en", "/en/", "/en/1", "/en/12/x", "//", "/EN/"]
        )
    )
    rules = [
        (*rng.choice(host_paths[3:]), rng.choice(["allow", "block"])) for _ in range(45)
    ]
    pages_df = create_small_dataframe(
        spark,
        [(f"https://{host.upper()}{path}?next=/en/#a",) for host, path in host_paths],
        "url string",
    )
    result_df = apply_url_rules(
        pages_df,
        create_small_dataframe(spark, rules, RULES_SCHEMA),
        trie_bytes=trie_bytes,
    )
    expected = [
        (host, path, *brute_force_rule_match(rules, host, path))
        for host, path in host_paths
    ]
    assert_rows(result_df.select("host", "path", "verdict", "rule"), expected)


def test_handles_edge_case_urls_rules_and_column_name_collisions(spark):
    long_path = "/x" * 300_000
    urls = [
        None,
        None,
        "",
        "a.test/x",
        "://É.TEST#/x",
        "a://test/b://c",
        f"a://test{long_path}",
    ]
    pages_df = create_small_dataframe(
        spark, [(url,) for url in urls], "url string"
    ).withColumns({"best": lit(1), "host": lit(1)})
    rules_df = create_small_dataframe(
        spark, [("TEST", None, "allow")] * 2, RULES_SCHEMA
    )
    allowed = [("É.test", ""), ("test", "/b://c"), ("test", long_path)]
    expected = [("", "", None, "block", 1)] * 4 + [
        (*host_path, "test", "allow", 1) for host_path in allowed
    ]
    assert_rows(
        apply_url_rules(pages_df, rules_df, "block").select(
            "host", "path", "rule", "verdict", "best"
        ),
        expected,
    )
    assert_rows(
        apply_url_rules(pages_df, rules_df.limit(0))
        .select("rule", "verdict")
        .distinct(),
        [(None, "allow")],
    )
    assert_rows(apply_url_rules(pages_df.limit(0), rules_df), [])
    with pytest.raises(ValueError, match="allow or block"):
        apply_url_rules(
            pages_df, create_small_dataframe(spark, [("test", "/", None)], RULES_SCHEMA)
        )
