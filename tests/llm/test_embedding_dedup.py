"""Tests for embedding near-deduplication against a brute-force all-pairs comparison."""

import numpy as np
from pyspark.sql.functions import lit

from cartlake.llm.embedding_dedup import (
    SearchConfig,
    tune_beam_width,
    cluster_embeddings,
)
from cartlake.llm.hnsw import Graph
from cartlake.session import create_small_dataframe
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import reference_connected_components

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_sharded_search_has_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(900, 32))
    cluster_ids = np.concatenate(
        [np.arange(900), rng.integers(100, size=500), np.zeros(400, int)]
    )
    vectors = (
        centroids[cluster_ids] + rng.normal(scale=0.13, size=(len(cluster_ids), 32))
    ).astype(np.float32)
    vectors = np.vstack([vectors, vectors[-1:].repeat(50, 0)])
    labels = np.append(cluster_ids % 2, np.zeros(50, int))
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.98
    ) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    expected_roots = reference_connected_components(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )

    rows = list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )
    actual = sorted(
        collect_rows(
            cluster_embeddings(
                create_small_dataframe(spark, rows, EMBEDDINGS_SCHEMA),
                SearchConfig(shard_size=300),
            )
        )
    )
    neighbor_counts = np.array([row[1] for row in actual])
    assert (
        neighbor_counts <= adjacency.sum(axis=1)
    ).all() and neighbor_counts.sum() >= 0.98 * adjacency.sum()
    assert all(
        expected_roots[vec_id] == expected_roots[root] and is_kept == (vec_id == root)
        for vec_id, _, root, is_kept in actual
    )
    assert (
        np.mean([expected_roots[vec_id] == root for vec_id, _, root, _ in actual])
        >= 0.98
    )


def test_tuning_increases_beam_width_to_meet_target_recall():
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(3000, 64)))
    queries = l2_normalize(vectors[:400] + rng.normal(scale=0.015, size=(400, 64)))
    graph = Graph.build(vectors)
    tuned_width = tune_beam_width(graph, vectors, queries, SearchConfig(first_beam=1))
    initial_recall, tuned_recall = (
        graph.within(queries, 0.98, width).diagonal().mean()
        for width in (1, tuned_width)
    )
    assert initial_recall < 0.98 <= tuned_recall


def test_narrow_beam_finds_all_neighbors_in_dense_cluster():
    rng = np.random.default_rng(3)
    background = l2_normalize(rng.normal(size=(1500, 64)))
    cluster = l2_normalize(background[0] + rng.normal(scale=0.008, size=(600, 64)))
    vectors = np.vstack(
        [background[:1], rng.permutation(np.vstack([background[1:], cluster]))]
    )
    assert (
        Graph.build(vectors).within(cluster[:50], 0.98, 16).sum(axis=1) == 601
    ).all()


def test_invalid_vectors_are_singletons_and_clustering_is_transitive(spark):
    chain_rows = [
        (10 + step, [np.cos(0.15 * step), np.sin(0.15 * step)], 1) for step in range(3)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    singleton_rows = [
        (100 + i, vector, 1)
        for i, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    singleton_rows += [
        (200, [1.0, 0.0], None),
        (201, [1.0, 0.0], None),
        (202, [1.0, 0.0], 2),
        (203, [1.0, 0.0, 0.0], 1),
    ]
    duplicate_rows = [
        (7, [0.0, -3e30], 1),
        (7, [0.0, -3e30], 1),
        (None, [0.0, -1e-30], 1),
    ]
    df = create_small_dataframe(
        spark, chain_rows + singleton_rows + duplicate_rows, EMBEDDINGS_SCHEMA
    ).withColumns({"node": lit(1), "kept": lit(1)})
    expected = [
        (10, 1, 10, True),
        (11, 2, 10, False),
        (12, 1, 10, False),
        *[(7, 2, 7, True)] * 2,
        (None, 2, 7, False),
    ]
    assert_rows(
        cluster_embeddings(df),
        expected + [(row[0], 0, row[0], True) for row in singleton_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        cluster_embeddings(create_small_dataframe(spark, [], EMBEDDINGS_SCHEMA)), []
    )
