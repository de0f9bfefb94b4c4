"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from cartlake.llm import suffix_dedup
from cartlake.llm.suffix_dedup import remove_repeated_passages
from cartlake.llm.suffix_sort import sort_with_common_prefixes
from tests.compare import assert_rows
from tests.llm.corpus import create_documents_df, generate_text


def brute_force_dedup(rows, width):
    seen, results = set(), []
    for doc_id, text in rows:
        content = (text or "").encode()
        removed = np.zeros(len(content), bool)
        for start in range(len(content) - width + 1):
            if content[start : start + width] in seen:
                removed[start : start + width] = True
            seen.add(content[start : start + width])
        span_count = np.count_nonzero(np.diff(removed.astype(int), prepend=0) == 1)
        results.append(
            (
                doc_id,
                len(content),
                span_count,
                np.frombuffer(content, np.uint8)[~removed].tobytes(),
            )
        )
    return results


def summarize_dedup(docs_df, *dedup_args):
    return remove_repeated_passages(docs_df, *dedup_args).select(
        "doc_id", "n_bytes", size("removed"), "kept"
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=19, max_size=19) | st.just("a" * 19), max_size=60)
)
def test_multikey_quicksort_returns_order_and_common_prefix_lengths(texts):
    order, prefix_lengths = sort_with_common_prefixes(
        np.frombuffer("".join(texts).encode(), np.uint8).reshape(-1, 19)
    )
    sorted_texts = sorted(texts)
    assert [texts[index] for index in order] == sorted_texts
    for previous, text, length in zip(
        sorted_texts, sorted_texts[1:], prefix_lengths[1:], strict=False
    ):
        assert previous[:length] == text[:length] and (
            length == 19 or previous[length] != text[length]
        )


@pytest.mark.parametrize(
    ("width", "bucket_bytes"), [(100, 2**20), (100, 4000), (20, 9000), (9, 20_000)]
)
def test_removes_exactly_the_repeated_bytes(spark, width, bucket_bytes):
    rng = random.Random(bucket_bytes)
    passages = [
        generate_text(rng, 60)[:length]
        for length in (40, 90, 97, 98, 99, 100, 101, 150, 300)
    ]
    texts = [
        "".join(
            rng.choice([generate_text(rng, rng.randint(0, 12)), *passages])
            for _ in range(rng.randint(1, 5))
        )
        for _ in range(250)
    ]
    long_text = generate_text(rng, 12_000)
    texts += [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "x" * 5000,
        "ab" * 900,
        "\0" * 300,
        "😀" * 80,
        long_text,
        long_text[30_000:] + "!",
    ]
    rng.shuffle(texts)
    rows = [(3 * index - 50, text) for index, text in enumerate(texts)]
    assert_rows(
        summarize_dedup(create_documents_df(spark, rows), width, bucket_bytes),
        brute_force_dedup(rows, width),
    )


def test_long_periodic_texts_are_deduplicated_exactly_and_emit_few_suffixes(spark):
    texts = [
        "<" + "x" * 300_000 + ">",
        "la " * 50_000 + "x" * 150,
        "=" * 101,
        "=" * 103 + "!",
        ("=" * 70 + "\n") * 9,
    ]
    rows = list(enumerate(texts))
    assert_rows(
        summarize_dedup(create_documents_df(spark, rows)), brute_force_dedup(rows, 100)
    )
    batch = pa.record_batch({"id": [0, 1], "tag": [0, 0], "text": texts[:2]})
    assert sum(map(len, suffix_dedup._Suffixes(100).of(batch))) < 200


def test_matches_do_not_cross_document_boundaries(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=160))
    rows = [(1, text[:80]), (2, text[80:]), (3, text)]
    assert_rows(
        summarize_dedup(
            create_documents_df(spark, rows, 1).sortWithinPartitions("doc_id")
        ),
        brute_force_dedup(rows, 100),
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = "".join(random.Random(2).choices("abcdefgh", k=200))
    docs_df = create_documents_df(spark, [(4, text)] * 4 + [(None, text)]).withColumns(
        {"id": lit(0), "spans": lit("mine")}
    )
    assert_rows(
        summarize_dedup(docs_df),
        [(4, 200, 0, text.encode())] * 4 + [(None, 200, 1, b"")],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(summarize_dedup(create_documents_df(spark, [])), [])
