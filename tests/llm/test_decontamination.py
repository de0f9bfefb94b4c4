"""Tests for benchmark decontamination against a reference edit distance implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql.functions import inline, lit

from cartlake.llm.arrays import sizes_to_offsets
from cartlake.llm.cgk import substring_distance
from cartlake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    index_items,
    normalize_texts,
    with_leaks,
)
from cartlake.llm.screening import may_contain
from cartlake.session import create_small_dataframe
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import create_documents_df, generate_text

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_char in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != item_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_char_edits(chance, text, edits):
    chars = list(text)
    for _ in range(edits):
        pos = chance.choice([i for i, char in enumerate(chars) if char.isascii()])
        chars[pos : pos + 1] = chance.choice([[], ["x"], ["x", chars[pos]]])
    return "".join(chars)


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=12),
    st.text("abc", max_size=30),
    st.integers(0, 6),
)
def test_bit_vector_distance_matches_reference_edit_distance(item, text, limit):
    assert substring_distance(item.encode(), text.encode(), limit) == min(
        reference_edit_distance(item, text), limit + 1
    )


def test_screening_prunes_regions_by_block_edit_distance_without_false_negatives():
    rng = random.Random(7)
    items = ["".join(rng.choices("abcd ", k=size)) for size in (5, 40, 63, 64, 65, 130)]
    max_edits = np.array([len(item) // 8 for item in items])
    item_ids = [i % len(items) for i in range(900)]
    texts = [
        apply_char_edits(rng, items[n], rng.randint(0, 3 * max_edits[n] + 1)).encode()
        for n in item_ids
    ]
    items, offsets = [item.encode() for item in items], sizes_to_offsets(
        [len(text) for text in texts]
    )
    regions = np.column_stack([item_ids, offsets[:-1], offsets[1:]])
    candidate_mask = may_contain(
        items, max_edits, np.frombuffer(b"".join(texts), np.uint8), regions
    )
    for item_id, text, is_candidate in zip(
        item_ids, texts, candidate_mask, strict=True
    ):
        is_match = reference_edit_distance(items[item_id], text) <= max_edits[item_id]
        assert (
            is_candidate == is_match
            if len(items[item_id]) <= 64
            else is_candidate >= is_match
        )


def test_near_misses_skip_exact_distance_computation(monkeypatch):
    # Synthetic data: one benchmark item and texts that contain its first two thirds.
    rng, distance_calls = random.Random(8), []
    item = generate_text(rng, 60)[:240].strip()
    texts = [item[:160] + generate_text(rng, 30) for _ in range(500)] + [
        item,
        item[:100] + "x" + item[100:],
    ]

    def distance_spy(*args):
        distance_calls.append(args)
        return substring_distance(*args)

    monkeypatch.setattr("cartlake.llm.decontamination.substring_distance", distance_spy)
    (index,) = index_items([Row(item_id=7, text=item)], MatchConfig())
    assert list(index.leaks(*normalize_texts(pa.array(texts)))) == [
        (500, 7, 0),
        (501, 7, 1),
    ]
    assert len(distance_calls) < 50


def test_finds_exact_matches_at_any_offset_in_any_slice(spark):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng, 400)[: 17 + item_id**2].strip())
        for item_id in range(30)
    ]
    rows = [
        (
            n,
            generate_text(rng, n % 7 * 9)
            + items[n % 30][1]
            + generate_text(rng, n % 3 * 20),
        )
        for n in range(300)
    ]
    rows.append((300, generate_text(rng, 200_000) + items[0][1]))
    leaks_df = with_leaks(
        create_documents_df(spark, rows),
        create_small_dataframe(spark, items, BENCHMARK_SCHEMA),
        MatchConfig(slice_bytes=6000),
    )
    assert_rows(
        leaks_df.select("doc_id", inline("leaks")), [(n, n % 30, 0) for n, _ in rows]
    )


def test_fuzzy_matching_meets_target_recall_with_exact_distances(spark):
    rng = random.Random(2)
    edit_rate = MatchConfig().edit_rate
    items = [generate_text(rng, rng.randint(12, 40)) for _ in range(50)]
    max_edits = [int(len(item.encode()) * edit_rate) for item in items]
    edits = [max_edits[n % 50] * (1 + n // 200) for n in range(260)]
    texts = [
        f"{generate_text(rng, 4)} {apply_char_edits(rng, items[n % 50], edits[n])}."
        for n in range(260)
    ]
    distances = [
        reference_edit_distance(items[n % 50].encode(), " ".join(text.split()).encode())
        for n, text in enumerate(texts)
    ]
    expected = {
        (n, n % 50, distance)
        for n, distance in enumerate(distances)
        if distance <= max_edits[n % 50]
    }
    leaks_df = with_leaks(
        create_documents_df(spark, list(enumerate(texts))),
        create_small_dataframe(spark, list(enumerate(items)), BENCHMARK_SCHEMA),
    )
    actual = set(collect_rows(leaks_df.select("doc_id", inline("leaks"))))
    assert actual <= {(n, n % 50, distance) for n, distance in enumerate(distances)}
    assert len(actual & expected) >= 0.93 * len(expected) and len(actual - expected) > 0


def apply_word_edits(chance, text, edits):
    words = text.split(" ")
    for pos in chance.sample(range(len(words)), len(words)):
        replacement = generate_text(chance, 1)
        cost = max(len(words[pos].encode()), len(replacement.encode()))
        if cost <= edits:
            words[pos], edits = replacement, edits - cost
    return " ".join(words)


def test_finds_all_matches_within_reported_edit_rate(spark):
    # The benchmark items and their perturbed copies are synthetic.
    rng = random.Random(6)
    items = [generate_text(rng, size) for size in range(5, 45)]
    copies = [
        (
            item_id,
            f"{generate_text(rng, n * 40)} {apply_edits(rng, item, int(len(item.encode()) * edit_rate))}".lstrip(),
        )
        for item_id, item in enumerate(items)
        for apply_edits in (apply_char_edits, apply_word_edits)
        for n, edit_rate in enumerate([0.1, 0.15, 0.15])
    ]
    expected = []
    for doc_id, (item_id, text) in enumerate(copies):
        item = items[item_id].encode()
        distance = reference_edit_distance(
            item,
            " ".join(text.split()).encode()[-2 * len(item) :]
            + b" " * text.endswith(" "),
        )
        if distance <= int(len(item) * MatchConfig().reported_edit_rate):
            expected.append((doc_id, item_id, distance))
    docs_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(copies)], 1
    )
    leaks_df = with_leaks(
        docs_df, create_small_dataframe(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    )
    assert len(expected) > 0.95 * len(copies)
    assert_rows(leaks_df.select("doc_id", inline("leaks")), expected)


def test_ignores_matches_above_reported_edit_rate_and_handles_repetitive_text(spark):
    item = "".join(random.Random(5).choices("abcdefghij", k=200))
    rows = [(1, item[:170] + "x" * 30), (2, item[:169] + "x" * 31), (3, "z" * 500_000)]
    leaks_df = with_leaks(
        create_documents_df(spark, rows),
        create_small_dataframe(spark, [(1, item), (2, "z" * 400)], BENCHMARK_SCHEMA),
    )
    assert_rows(leaks_df.select("doc_id", inline("leaks")), [(1, 1, 30), (3, 2, 0)])


def test_preserves_clean_rows_edge_case_rows_and_input_columns(spark):
    rng = random.Random(3)
    item = generate_text(rng, 30)
    clean_text = generate_text(rng, 300)
    unnormalized_item = item.upper().replace(" ", " \n")
    clean_rows = [
        (1, clean_text),
        (1, clean_text),
        (None, "short"),
        (2, None),
        (3, ""),
        (4, item[:90]),
        (5, item[90:]),
    ]
    docs_df = create_documents_df(
        spark, [*clean_rows, (6, unnormalized_item), (None, item)], 1
    ).withColumn("leaks", lit("mine"))
    benchmark_df = create_small_dataframe(
        spark,
        [(None, item), (2, item), (3, None), (4, ""), (5, "short")],
        BENCHMARK_SCHEMA,
    )
    result_df = drop_contaminated(docs_df, benchmark_df)
    assert_rows(
        result_df.select("doc_id", "text", "leaks"),
        [(*row, "mine") for row in clean_rows],
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert (
        drop_contaminated(docs_df.filter("doc_id IN (2, 3)"), benchmark_df).count() == 2
    )
    assert drop_contaminated(docs_df.limit(0), benchmark_df).count() == 0


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="recall"):
        index_items(
            [Row(item_id=1, text=generate_text(random.Random(4), 40))],
            MatchConfig(edit_rate=0.5, max_walks=2),
        )
