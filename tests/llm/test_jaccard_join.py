"""Tests for the n-gram Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cartlake.llm import jaccard_join
from cartlake.llm.jaccard_join import (
    drop_near_duplicates,
    count_neighbors,
    similar_pairs,
    cluster_near_duplicates,
)
from cartlake.llm.words import shingle_sets
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    reference_connected_components,
    words,
)


def shingles(text, width=5):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def brute_force_jaccard_pairs(rows, width, threshold_pct):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    pairs = itertools.combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def generate_near_duplicate_clusters(seed):
    """Generate clusters by making small edits to earlier texts, so many pairs fall near the similarity threshold."""
    rng, texts = random.Random(seed), []
    shared_passage = words(rng, 60)
    for _ in range(25):
        cluster = [
            words(rng, rng.choice([3, 8, 20, 60, 150]))
            + rng.choice([[], shared_passage])
        ]
        for _ in range(rng.randint(0, 25)):
            edited = list(rng.choice(cluster))
            pos = rng.randrange(len(edited) + 1)
            edited[pos : pos + rng.randint(0, 3)] = words(rng, rng.randint(0, 4))
            cluster.append(edited)
        texts += [rng.choice([" ", "\n", " \t"]).join(tokens) for tokens in cluster]
    long_text = generate_text(rng, 30_000)
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        long_text,
        f"{long_text} end",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbé \n\x00", max_size=40)), st.integers(1, 5))
def test_shingle_set_sizes_match_reference(texts, width):
    hashes, sizes = shingle_sets(pa.array(texts, pa.string()), width)
    assert sizes.tolist() == [len(shingles(text, width)) for text in texts]
    assert len(set(hashes.tolist())) == len(
        set().union(*(shingles(text, width) for text in texts))
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_clusters_match_brute_force_components(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "_PROBES_PER_TILE", 5)
    rows = generate_near_duplicate_clusters(width)
    roots = reference_connected_components(
        [doc_id for doc_id, _ in rows], brute_force_jaccard_pairs(rows, width, percent)
    )
    expected = [
        (doc_id, len(shingles(text, width)), roots[doc_id]) for doc_id, text in rows
    ]
    assert_rows(
        cluster_near_duplicates(create_documents_df(spark, rows), width, percent),
        expected,
    )


def test_pairs_and_membership_cover_each_edge_exactly_once(spark):
    rows = generate_near_duplicate_clusters(7)
    edges_df, membership_df = similar_pairs(create_documents_df(spark, rows))
    node_ids = dict(collect_rows(membership_df))
    expected = {
        tuple(sorted((node_ids[a], node_ids[b])))
        for a, b in brute_force_jaccard_pairs(rows, 5, 80)
        if node_ids[a] != node_ids[b]
    }
    assert sorted(tuple(sorted(edge)) for edge in collect_rows(edges_df)) == sorted(
        expected
    )


def test_neighbor_counts_include_exact_duplicates(spark):
    rows = generate_near_duplicate_clusters(8)
    counts = Counter(
        doc_id for pair in brute_force_jaccard_pairs(rows, 5, 80) for doc_id in pair
    )
    assert_rows(
        count_neighbors(create_documents_df(spark, rows)),
        [(doc_id, counts[doc_id]) for doc_id, _ in rows],
    )


def test_similarity_threshold_is_inclusive(spark):
    tokens = words(random.Random(3), 14)
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:12])),
        (3, " ".join(tokens[3:])),
    ]
    assert_rows(
        cluster_near_duplicates(create_documents_df(spark, rows)),
        [(1, 10, 1), (2, 8, 1), (3, 7, 3)],
    )


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs in each verification round."""
    counts = []
    original_verify = jaccard_join._PrefixJoin.verify
    monkeypatch.setattr(
        jaccard_join._PrefixJoin,
        "verify",
        lambda self, pairs: counts.append(pairs.count())
        or original_verify(self, pairs),
    )
    return counts


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, verified):
    base_tokens = words(random.Random(4), 300)
    rows = [
        (n, " ".join([*base_tokens[: n % 300], f"own{n}", *base_tokens[n % 300 + 1 :]]))
        for n in range(1500)
    ]
    assert_rows(
        cluster_near_duplicates(create_documents_df(spark, rows))
        .select("component_id")
        .distinct(),
        [(0,)],
    )
    assert sum(verified) < 20 * len(rows)


def test_group_mostly_just_below_threshold_avoids_all_pairs_verification(
    spark, verified
):
    rng = random.Random(5)
    base_tokens = words(rng, 150)
    edit_positions = [rng.sample(range(150), 3) for _ in range(500)]
    rows = [
        (
            n,
            " ".join(
                f"own{n}" if pos in edit_positions[n] else word
                for pos, word in enumerate(base_tokens)
            ),
        )
        for n in range(500)
    ]
    roots = reference_connected_components(
        list(range(500)), brute_force_jaccard_pairs(rows, 5, 80)
    )
    assert_rows(
        cluster_near_duplicates(create_documents_df(spark, rows)).drop("n_shingles"),
        roots.items(),
    )
    assert sum(verified) < 20 * len(rows)


def test_keeps_one_row_per_cluster_regardless_of_ids_and_column_names(spark):
    first, second, third = (generate_text(random.Random(seed), 80) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (9, first + " more"),
        (None, first),
        (5, second),
        (None, third),
        (None, third),
    ]
    docs_df = create_documents_df(
        spark, [*rows, (1, None), (1, None), (3, None), (2, " ")]
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("digest", "node", "copy_no", "identity", "a.b")}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(5, first), (5, second), (None, third), (1, None), (3, None), (2, " ")]
    assert_rows(
        deduplicated_df.select("doc_id", "text", "digest"),
        [(*row, "mine") for row in expected],
    )


def test_empty_input_returns_no_clusters(spark):
    assert_rows(cluster_near_duplicates(create_documents_df(spark, [])), [])
