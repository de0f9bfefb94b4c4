"""Cluster near-duplicate embeddings using one HNSW graph per shard.

Exact duplicates are collapsed first. Each label's distinct vectors are hash-partitioned into shards of bounded size,
and every pair of shards within a label is searched, including each shard against itself. Pairs of different shards
only need searching in one direction. Each search measures its recall against brute force and doubles its beam width
until it meets the target. Candidates are verified in double precision. Tasks emit link counts and a spanning forest,
never the full list of matching pairs.

Edge cases: a vector matches nothing if it is null, empty or zero, has a null or non-finite element, or has a null
label. Vectors of different dimensions aren't compared. Every row counts as a separate vector, so duplicate rows match
each other, and null or duplicate ids are passed through. Other columns are ignored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    unhex,
    when,
    xxhash64,
)

from cartlake.llm.arrays import to_numpy
from cartlake.llm.components import (
    connected_components,
    contract_to_stars,
    with_component_id,
)
from cartlake.llm.frames import store
from cartlake.llm.hnsw import QUERY_BATCH_SIZE, Graph
from cartlake.operators.joins import join_summary

_SHARD_SCHEMA = "space binary, shard bigint, shards bigint, nodes binary, copies binary, vectors binary, links binary"
_SEARCH_RESULT_SCHEMA = "node bigint, parent bigint, n_links bigint"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the approximate nearest neighbor search."""

    min_cosine: float = 0.98
    target_recall: float = 0.995
    """Mean recall that the audit queries must reach."""
    audit_queries: int = 256
    first_beam: int = 16
    shard_size: int = 8192
    """Mean number of vectors per shard. Each task holds two shards in memory."""


def _digest(*cols: Column | str) -> Column:
    """Hash the columns into a 128-bit join key."""
    return unhex(
        format_string("%016x%016x", *[xxhash64(lit(seed), *cols) for seed in (1, 2)])
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class _Shard:
    """A shard deserialized from the row's columns that start with ``prefix``."""

    def __init__(self, row: dict, prefix: str, dtype: type):
        self.nodes = np.frombuffer(row[f"{prefix}nodes"], np.int64)
        self.copies = np.frombuffer(row[f"{prefix}copies"], np.int64)
        self.vectors = _l2_normalize(
            np.frombuffer(row[f"{prefix}vectors"], dtype)
            .reshape(len(self.nodes), -1)
            .astype(float)
        )


def _build_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("digest")
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    arrays = {
        "nodes": to_numpy(rows, "node"),
        "copies": to_numpy(rows, "copies"),
        "vectors": vectors,
        "links": Graph.build(_l2_normalize(vectors.astype(float))).links,
    }
    shard_metadata = {name: rows[name][:1] for name in ("space", "shard", "shards")}
    return pa.table(
        shard_metadata | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _min_search_similarity(config: SearchConfig) -> float:
    """Return a relaxed threshold for graph traversal, since the path to a match may go through near misses."""
    return config.min_cosine - (1 - config.min_cosine) / 2 - 1e-4


def tune_beam_width(
    graph: Graph, vectors: np.ndarray, queries: np.ndarray, config: SearchConfig
) -> int:
    """Double the beam width until sampled queries reach the target recall against brute force, and return it.

    Most real queries have no match, so the sample also includes synthetic probes: the shard's own vectors, perturbed
    to be just above the similarity threshold.
    """
    rng = np.random.default_rng(len(vectors))
    sample = rng.choice(queries, min(config.audit_queries, len(queries)), replace=False)
    probes = rng.choice(vectors, min(config.audit_queries, len(vectors)), replace=False)
    probes = _l2_normalize(
        probes
        + 0.99
        * np.sqrt(1 - config.min_cosine**2)
        * _l2_normalize(rng.normal(size=probes.shape))
    )
    audit_vectors = np.vstack([sample, probes])
    ground_truth = audit_vectors @ vectors.T >= config.min_cosine
    audit_vectors = audit_vectors[ground_truth.any(axis=1)]
    ground_truth = ground_truth[ground_truth.any(axis=1)]
    beam_width = config.first_beam
    while beam_width < len(vectors) and len(audit_vectors):
        true_positives = (
            graph.within(audit_vectors, _min_search_similarity(config), beam_width)
            & ground_truth
        )
        if (
            np.mean(true_positives.sum(axis=1) / ground_truth.sum(axis=1))
            >= config.target_recall
        ):
            break
        beam_width *= 2
    return beam_width


def _search_shard_pair(
    shard_pair: pa.Table, config: SearchConfig, dtype: type
) -> pa.Table:
    """Search the index shard's HNSW graph for the vectors of the query shard (the ``guest_`` columns)."""
    row = shard_pair.to_pylist()[0]
    index_shard = _Shard(row, "", dtype)
    query_shard = _Shard(row, "guest_", dtype)
    graph = Graph(index_shard.vectors, np.frombuffer(row["links"], np.int32))
    beam_width = tune_beam_width(
        graph, index_shard.vectors, query_shard.vectors, config
    )

    nodes = np.union1d(index_shard.nodes, query_shard.nodes)
    index_positions = np.searchsorted(nodes, index_shard.nodes)
    query_positions = np.searchsorted(nodes, query_shard.nodes)
    n_links = np.zeros(len(nodes), np.int64)
    parent = np.arange(len(nodes))
    for offset in range(0, len(query_shard.nodes), QUERY_BATCH_SIZE):
        queries = query_shard.vectors[offset : offset + QUERY_BATCH_SIZE]
        is_link = graph.within(queries, _min_search_similarity(config), beam_width)
        if row["shard"] == row["guest_shard"]:
            is_link &= np.tri(*is_link.shape, offset - 1, bool)
        for query_idx in np.flatnonzero(is_link.any(axis=1)):
            neighbors = np.flatnonzero(is_link[query_idx])
            is_link[query_idx, neighbors] = (
                index_shard.vectors[neighbors] @ queries[query_idx] >= config.min_cosine
            )
        query_indices, neighbors = np.divmod(
            np.flatnonzero(is_link), len(index_shard.nodes)
        )
        src = query_positions[query_indices + offset]
        dst = index_positions[neighbors]
        np.add.at(n_links, src, index_shard.copies[neighbors])
        np.add.at(n_links, dst, query_shard.copies[query_indices + offset])
        needs_merge = parent[src] != parent[dst]
        merged, roots = contract_to_stars(
            parent[src[needs_merge]], parent[dst[needs_merge]]
        )
        parent[merged] = roots
        parent = parent[parent]
    return pa.table(
        {"node": nodes, "parent": nodes[parent], "n_links": n_links}
    ).filter(n_links > 0)


def cluster_embeddings(
    embeddings_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``, ``label``) rows, comparing only vectors with the same label.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other vectors it matches directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether ``vec_id`` is that id).
    """
    if not 0 < config.min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    is_float32 = (
        embeddings_df.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    dtype = np.float32 if is_float32 else np.float64
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = (
        col("label").isNotNull()
        & forall(vector, lambda x: F.abs(x) < float("inf"))
        & exists(vector, lambda x: x != 0)
    )
    hashed_df = store(
        embeddings_df.select(
            "vec_id",
            when(is_valid, _digest("label", vector)).alias("digest"),
            _digest("label", size(vector)).alias("space"),
            vector.alias("vector"),
        )
    )
    valid_df = hashed_df.filter("digest IS NOT NULL")
    distinct_df = store(
        valid_df.groupBy("digest", "space", "vector")
        .agg(count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    shard_counts_df = distinct_df.groupBy("space").agg(
        ceil(count("*") / config.shard_size).alias("shards")
    )
    shards_df = store(
        join_summary(distinct_df, shard_counts_df, ["space"])
        .withColumn("shard", pmod(xxhash64("digest"), "shards"))
        .groupBy("space", "shard")
        .applyInArrow(_build_shard, _SHARD_SCHEMA)
    )
    query_shards_df = shards_df.select(
        "space",
        explode(sequence("shard", col("shards") - 1)).alias("shard"),
        *[
            col(name).alias(f"guest_{name}")
            for name in ("shard", "nodes", "copies", "vectors")
        ],
    )
    shard_pairs_df = shards_df.join(query_shards_df, ["space", "shard"]).repartition(
        "guest_shard", "space", "shard"
    )
    search_results_df = store(
        shard_pairs_df.groupBy("guest_shard", "space", "shard").applyInArrow(
            lambda shard_pair: _search_shard_pair(shard_pair, config, dtype),
            _SEARCH_RESULT_SCHEMA,
        )
    )

    duplicate_counts_df = distinct_df.select(
        "node", (col("copies") - 1).alias("n_links"), "digest"
    )
    link_counts_df = (
        duplicate_counts_df.unionByName(
            search_results_df.drop("parent"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"), F.max("digest").alias("digest"))
    )
    roots_df = connected_components(search_results_df.select("node", "parent"))
    components_df = with_component_id(
        valid_df.select("vec_id", "digest")
        .join(link_counts_df, "digest")
        .drop("digest"),
        roots_df,
        "vec_id",
    )
    invalid_df = hashed_df.filter("digest IS NULL").select("vec_id", lit(0), "vec_id")
    clusters_df = components_df.select("vec_id", "n_links", "component_id").union(
        invalid_df
    )
    return clusters_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
