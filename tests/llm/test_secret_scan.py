"""Tests for secret scanning against a pure-Python reference implementation. All credentials are fake."""

import random
import re

from pyspark.sql.functions import lit

from cartlake.llm.secret_scan import SECRET_RULES, find_secrets
from tests.compare import collect_rows
from tests.llm.corpus import create_documents_df

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_VALUE = "madeUp/Value+0" * 3


def reference_secret_scan(text):
    paragraph_breaks = [match.start() for match in re.finditer(r"\n[\t\r ]*\n", text)]
    candidates = [
        (
            match.start(1),
            rule_index,
            match.end(1),
            rule,
            sum(pos < match.start(1) for pos in paragraph_breaks),
        )
        for rule_index, rule in enumerate(SECRET_RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if re.search(rule.value, match[1])
    ]
    return [
        (rule.name, start, end)
        for start, _, end, rule, paragraph in sorted(candidates)
        if rule.is_strong
        or any(
            (rule.role == "secret") != (other_rule.role == "secret")
            for *_, other_rule, other_paragraph in candidates
            if other_paragraph == paragraph
        )
    ]


def collect_spans(docs_df):
    rows = collect_rows(find_secrets(docs_df))
    return [
        (doc_id, [tuple(span.values()) for span in spans]) for doc_id, spans in rows
    ]


def test_spans_match_reference_scan(spark):
    rng = random.Random(1)
    fragments = [
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:17],
        FAKE_SECRET_VALUE,
        "0af" * 5,
        "0af3" * 4,
        "TOKEN = '",
        "Api_Key:",
        "passwd=",
        "secret",
        "pw12",
    ]
    fragments += [
        "user: ann",
        "host=db.test",
        "ftp://files.test/a",
        "😀é",
        "\n\n",
        "\n \n",
        "\n",
        " ",
        " ",
        " ",
        "x " * 20,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(600)]
    texts.append("plain words " * 100_000 + "login=bob password=pw12")
    actual = dict(collect_spans(create_documents_df(spark, list(enumerate(texts)))))
    assert actual == {
        doc_id: reference_secret_scan(text) for doc_id, text in enumerate(texts)
    }
    assert {span[0] for spans in actual.values() for span in spans} == {
        rule.name for rule in SECRET_RULES
    }


def test_low_confidence_matches_are_reported_only_when_paired(spark):
    cases = {
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_VALUE}": ["access", "blob"],
        FAKE_SECRET_VALUE: [],
        "user=ann password=pw12": ["login", "short_secret"],
        "user=ann\n\npassword=pw12": [],
        "user=ann" + " " * 300 + "password=pw12": ["login", "short_secret"],
        "user=ann https://site.test": [],
        "https://site.test token=madeupmadeup": ["url", "assign"],
    }
    actual = dict(collect_spans(create_documents_df(spark, list(enumerate(cases)))))
    assert [
        [span[0] for span in actual[doc_id]] for doc_id in range(len(cases))
    ] == list(cases.values())


def test_pairs_overlapping_and_distant_matches_within_paragraph(spark):
    # These credentials are fake.
    block = "user=ann\n" + "retries: 3\n" * 1000
    texts = [
        "https://db.test/x?password=pw12",
        block + "password=pw12",
        block + "\npassword=pw12",
    ]
    assert dict(collect_spans(create_documents_df(spark, list(enumerate(texts))))) == {
        0: [("url", 0, 31), ("short_secret", 27, 31)],
        1: [("login", 5, 8), ("short_secret", len(block) + 9, len(block) + 13)],
        2: [],
    }


def test_returns_one_result_per_edge_case_row(spark):
    docs_df = create_documents_df(
        spark, [(1, FAKE_ACCESS_KEY_ID), (1, FAKE_ACCESS_KEY_ID), (None, None), (2, "")]
    )
    actual = collect_spans(
        docs_df.withColumns({name: lit(0) for name in ("spans", "row_no", "found")})
    )
    assert sorted(actual, key=str) == [
        *[(1, [("access", 0, 20)])] * 2,
        (2, []),
        (None, []),
    ]
    assert collect_spans(docs_df.limit(0)) == []
