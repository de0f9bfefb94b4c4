"""An exact Jaccard self-join on word shingles, by prefix, length, positional and suffix filters (Xiao et al., 2008).

When all sets use the same global order, two similar sets must share a shingle in their prefixes. Ordering by ascending
frequency keeps those prefixes selective. A join on prefix shingles generates candidate pairs of node ids, and each
pair is verified once.

Clustering avoids a full self-join within each group of near-duplicates. The texts for each prefix shingle are first
paired with a single anchor, which connects most of such a group at linear cost. Every candidate pair that still spans
two clusters is then verified, so the result matches the connected components of the full similarity graph.

Edge cases: words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the
shingle width becomes a single shingle. A null or blank text has no shingles and matches nothing. Texts are never
truncated. Rows are compared by text, so null and duplicate ids pass through, and duplicate rows match like any other
exact duplicates. Columns other than ``doc_id`` and ``text`` are ignored. Shingles are compared by 64-bit hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from cartlake.llm.arrays import sizes_to_offsets, concat_ranges, to_numpy, unpack
from cartlake.llm.components import connected_components, with_component_id
from cartlake.llm.frames import choose_partition_count, unique_column_name, store, total
from cartlake.llm.rare_first import build_shingle_sets, text_digest
from cartlake.operators.joins import join_summary
from cartlake.operators.rows import column

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

_SHINGLES_PER_GROUP = 700_000
_PROBES_PER_TILE = 2048
_PARITY_WORDS = ["parity_0", "parity_1"]
_POSTING_FIELDS = ["node", "size", "shared", "place", "previous", *_PARITY_WORDS]
_POSTING_SCHEMA = ", ".join(f"{name} bigint" for name in ("shingle", *_POSTING_FIELDS))
_EDGE_SCHEMA = "visitor bigint, resident bigint"


class _ShingleSet(NamedTuple):
    size: int
    shingles: np.ndarray
    counts: np.ndarray

    def rank_of(self, count: int, shingle: int) -> int:
        """Return the number of shared shingles that precede the given one in the global order."""
        start = self.counts.searchsorted(count)
        end = self.counts.searchsorted(count, "right")
        return start + self.shingles[start:end].searchsorted(shingle)


def _suffix_bound(
    probe: _ShingleSet,
    other: _ShingleSet,
    probe_range: range,
    other_range: range,
    depth: int = 2,
) -> int:
    """Return an upper bound on the overlap of two ranges by recursively splitting both at the same pivot shingle."""
    if not (depth and probe_range and other_range):
        return min(len(probe_range), len(other_range))
    mid = len(probe_range) // 2
    split = (
        other.rank_of(probe.counts[probe_range[mid]], probe.shingles[probe_range[mid]])
        - other_range.start
    )
    left_bound = _suffix_bound(
        probe, other, probe_range[:mid], other_range[:split], depth - 1
    )
    return left_bound + _suffix_bound(
        probe, other, probe_range[mid:], other_range[split:], depth - 1
    )


def _are_similar(probe: _ShingleSet, other: _ShingleSet, threshold_pct: int) -> bool:
    min_overlap = -(-threshold_pct * (probe.size + other.size) // (100 + threshold_pct))
    if (
        _suffix_bound(
            probe, other, range(len(probe.shingles)), range(len(other.shingles))
        )
        < min_overlap
    ):
        return False
    merged = np.sort(np.concatenate([probe.shingles, other.shingles]))
    return np.count_nonzero(merged[1:] == merged[:-1]) >= min_overlap


def _iter_shingle_sets(rows: pa.Table) -> Iterator[tuple[int, _ShingleSet]]:
    columns = [
        rows[name].to_pylist() for name in ("node", "size", "shingles", "counts")
    ]
    for node, size, shingles, counts in zip(*columns, strict=True):
        yield node, _ShingleSet(
            size, np.frombuffer(shingles, np.uint64), np.frombuffer(counts, np.uint32)
        )


def _verify_candidates(rows: pa.Table, threshold_pct: int) -> pa.Table:
    shingle_sets = dict(_iter_shingle_sets(rows))
    edges = [
        (node, candidate)
        for node, candidates in zip(
            rows["node"].to_pylist(), rows["residents"], strict=True
        )
        for candidate in candidates.as_py()
        if _are_similar(shingle_sets[node], shingle_sets[candidate], threshold_pct)
    ]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["visitor", "resident"]
    )


def _prefix_postings(
    batches: Iterator[pa.RecordBatch], threshold_pct: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, shared_counts = unpack(batch["shingles"], np.int64)
        sizes = to_numpy(batch, "size")
        prefix_lengths = shared_counts - -(-threshold_pct * sizes // 100) + 1
        row_idx, offsets = (
            np.repeat(np.arange(len(sizes)), prefix_lengths),
            sizes_to_offsets(shared_counts)[:-1],
        )
        prefix_idx = concat_ranges(offsets, prefix_lengths)
        word, bit = np.divmod(shingles % (64 * len(_PARITY_WORDS)), 64)
        parities = [
            np.bitwise_xor.reduceat((word == i) << bit, offsets)
            for i in range(len(_PARITY_WORDS))
        ]
        yield pa.record_batch(
            {
                "shingle": shingles[prefix_idx],
                "node": to_numpy(batch, "node")[row_idx],
                "size": sizes[row_idx],
                "shared": shared_counts[row_idx],
                "place": concat_ranges(sizes - shared_counts, prefix_lengths),
                "previous": pa.array(
                    shingles[prefix_idx - 1], mask=prefix_idx == offsets[row_idx]
                ),
                **{
                    name: parity[row_idx]
                    for name, parity in zip(_PARITY_WORDS, parities, strict=True)
                },
            }
        )


class _PrefixJoin:
    """An inverted index of prefix shingles for the sets that can match, with candidate generation and verification."""

    def __init__(self, shingle_sets: DataFrame, threshold_pct: int):
        if not 0 < threshold_pct <= 100:
            raise ValueError("percent must be from 1 to 100")
        self._percent = threshold_pct
        self._sets = shingle_sets.filter(length("shingles") > 0).select(
            "node", "size", "shingles", "counts"
        )
        postings = self._sets.drop("counts").mapInArrow(
            lambda batches: _prefix_postings(batches, threshold_pct), _POSTING_SCHEMA
        )
        self._postings = store(postings).select(
            "shingle", "node", struct(*_POSTING_FIELDS).alias("posting")
        )

    def _can_overlap(self, posting: Column, combined_size: Column) -> Column:
        """Apply the positional filter: enough shingles must remain from this position to reach the required overlap."""
        return (posting["size"] - posting["place"]) * (
            100 + self._percent
        ) >= self._percent * combined_size

    def _can_lead(self, posting: Column) -> Column:
        """Check whether the shingle is in the shorter indexing prefix, which suffices for the smaller set of a pair."""
        return self._can_overlap(posting, 2 * posting["size"])

    def _is_candidate(self, posting: Column, other: Column) -> Column:
        """Apply the length and positional filters and a suffix bound, treating this as the sets' first common shingle.

        Two sets differ in all their unique shingles, plus at least one shared shingle for each hash bucket where their
        parity bits differ. This prunes pairs in groups of texts that all fall just short of the threshold.
        """
        sizes = posting["size"], other["size"]
        parity_mismatches = sum(
            bit_count(posting[name].bitwiseXOR(other[name])) for name in _PARITY_WORDS
        )
        twice_max_overlap = posting["shared"] + other["shared"] - parity_mismatches
        return (
            (
                twice_max_overlap * (100 + self._percent)
                >= 2 * self._percent * (sizes[0] + sizes[1])
            )
            & (100 * least(*sizes) >= self._percent * greatest(*sizes))
            & self._can_overlap(posting, sizes[0] + sizes[1])
            & self._can_overlap(other, sizes[0] + sizes[1])
        )

    def anchor_pairs(self) -> DataFrame:
        """Pair each prefix shingle's texts with an anchor: the text where its relative position is lowest."""
        posting = col("posting")
        anchor = col("anchor")
        earliest = F.min(
            struct((posting["place"] / posting["size"]).alias("depth"), posting)
        )["posting"]
        anchors = (
            self._postings.filter(self._can_lead(posting))
            .groupBy("shingle")
            .agg(earliest.alias("anchor"))
        )
        candidates = join_summary(self._postings, anchors, ["shingle"])
        candidates = candidates.filter(
            (anchor["node"] != posting["node"]) & self._is_candidate(anchor, posting)
        )
        return _distinct_pairs(candidates, anchor, posting)

    def pairs_across(self, roots: DataFrame | None) -> DataFrame:
        """Return the candidate pairs that span two clusters, or all candidate pairs if ``roots`` is None.

        The largest cluster for each shingle is never self-joined, and long posting lists are split into tiles.
        """
        if roots is None:
            with_roots = self._postings.withColumn("root", col("node"))
        else:
            with_roots = self._postings.join(roots, "node", "left").withColumn(
                "root", coalesce("root", "node")
            )
        cross_cluster_shingles = (
            with_roots.groupBy("shingle", "root")
            .agg(
                F.count("*").alias("members"),
                bool_or(self._can_lead(col("posting"))).alias("leads"),
            )
            .groupBy("shingle")
            .agg(
                F.max(struct("members", "root"))["root"].alias("main_root"),
                ceil(F.sum("members") / _PROBES_PER_TILE).alias("tiles"),
                ((F.count("*") > 1) & bool_or("leads")).alias("is_mixed"),
            )
            .filter("is_mixed")
        )
        postings = store(
            join_summary(with_roots, cross_cluster_shingles, ["shingle"]).select(
                "shingle",
                "tiles",
                (col("root") != col("main_root")).alias("is_outsider"),
                col("posting").withField("root", col("root")).alias("posting"),
            )
        )
        posting = col("posting")
        indexed = col("lead")
        probe = col("probe")
        index_postings = postings.filter(self._can_lead(posting)).select(
            "shingle",
            explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
            col("is_outsider").alias("outsider_leads"),
            posting.alias("lead"),
        )
        probe_postings = postings.select(
            "shingle",
            pmod(xxhash64(posting["node"]), "tiles").alias("tile"),
            explode(array_distinct(array(lit(True), ~col("is_outsider")))).alias(
                "outsider_leads"
            ),
            posting.alias("probe"),
        )
        candidates = index_postings.join(
            probe_postings, ["shingle", "tile", "outsider_leads"]
        ).filter(
            self._is_candidate(indexed, probe)
            & (indexed["root"] != probe["root"])
            & (
                array(indexed["size"], indexed["node"])
                < array(probe["size"], probe["node"])
            )
            # Skip sets that share the previous shingle, as they were already paired on it.
            & coalesce(indexed["previous"] != probe["previous"], lit(True))
        )
        in_minor_cluster = col("outsider_leads")
        source = when(in_minor_cluster, indexed).otherwise(probe)
        target = when(in_minor_cluster, probe).otherwise(indexed)
        return _distinct_pairs(candidates, source, target)

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Materialize and return the pairs that pass the suffix filter and an exact overlap count.

        ``pairs`` should already be materialized. Pairs are hash-bucketed by ``resident``, and each set is shuffled once
        to each bucket that needs it. A skewed ``resident`` key that would overflow one bucket is salted across several.
        """
        threshold_pct = self._percent
        shingle_count = col("visitor_shingles")
        num_buckets = choose_partition_count(
            pairs.sparkSession, total(pairs, shingle_count), _SHINGLES_PER_GROUP
        )
        salt_counts = pairs.groupBy("resident").agg(
            ceil(F.sum(shingle_count) / _SHINGLES_PER_GROUP).alias("shares")
        )
        bucket = pmod(
            xxhash64("resident", pmod(xxhash64("visitor"), "shares")), lit(num_buckets)
        )
        bucket_nodes = (
            join_summary(pairs, salt_counts, ["resident"])
            .select(
                bucket.alias("home"),
                "resident",
                explode(array("visitor", "resident")).alias("node"),
            )
            .groupBy("home", "node")
            .agg(collect_list(nullif("resident", "node")).alias("residents"))
        )
        grouped_sets = bucket_nodes.join(self._sets, "node").groupBy("home")
        return store(
            grouped_sets.applyInArrow(
                lambda rows: _verify_candidates(rows, threshold_pct), _EDGE_SCHEMA
            )
        )


def _distinct_pairs(candidates: DataFrame, source: Column, target: Column) -> DataFrame:
    """Deduplicate candidates to one row per unordered pair, keyed by ``low`` and ``high``."""
    nodes = source["node"], target["node"]
    return (
        candidates.groupBy(least(*nodes).alias("low"), greatest(*nodes).alias("high"))
        .agg(
            F.min(source["node"]).alias("visitor"),
            F.max(source["shared"]).alias("visitor_shingles"),
        )
        .withColumn("resident", col("low") + col("high") - col("visitor"))
    )


def _has_words() -> Column:
    return coalesce(col("text").rlike(r"[^\x20\x09-\x0D]"), lit(False))


def _map_docs_to_nodes(docs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    doc_digests = docs.select("doc_id", text_digest(col("text")).alias("digest"))
    return doc_digests.join(
        shingle_sets.select("digest", "node", col("size").alias("n_shingles")), "digest"
    )


def _compute_clusters(
    docs: DataFrame, shingle_width: int, threshold_pct: int
) -> DataFrame:
    shingle_sets = build_shingle_sets(docs, shingle_width, threshold_pct)
    prefix_join = _PrefixJoin(shingle_sets, threshold_pct)
    anchor_pairs = store(prefix_join.anchor_pairs())
    roots = connected_components(prefix_join.verify(anchor_pairs))
    remaining_pairs = store(
        prefix_join.pairs_across(roots).join(anchor_pairs, ["low", "high"], "left_anti")
    )
    roots = connected_components(roots.union(prefix_join.verify(remaining_pairs)))
    clusters = with_component_id(
        _map_docs_to_nodes(docs, shingle_sets), roots, "doc_id"
    )
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return clusters.withColumn("component_id", component_id)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_width: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILAR_PERCENT,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    Two documents match if their sets of ``shingle_width``-word shingles have a Jaccard similarity of at least
    ``threshold_pct`` percent. ``component_id`` is null only if every ``doc_id`` in the cluster is null.
    """
    return _compute_clusters(docs, shingle_width, threshold_pct).select(
        "doc_id", "n_shingles", "component_id"
    )


def similar_pairs(
    docs: DataFrame,
    shingle_width: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILAR_PERCENT,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar text pairs as (``text_no``, ``other_text_no``), and a ``doc_id`` to ``text_no`` mapping.

    Exact duplicates share a ``text_no`` and aren't paired. Near-duplicates are, so the cost is quadratic in the size of
    their group; ``cluster_near_duplicates`` avoids that.
    """
    shingle_sets = build_shingle_sets(docs, shingle_width, threshold_pct)
    prefix_join = _PrefixJoin(shingle_sets, threshold_pct)
    edges = prefix_join.verify(store(prefix_join.pairs_across(None))).toDF(
        "text_no", "other_text_no"
    )
    return edges, _map_docs_to_nodes(docs, shingle_sets).select(
        "doc_id", col("node").alias("text_no")
    )


def count_neighbors(
    docs: DataFrame,
    shingle_width: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILAR_PERCENT,
) -> DataFrame:
    """Count the other documents that each ``doc_id`` matches, as ``n_links``. Costs as much as ``similar_pairs``."""
    edges, doc_nodes = similar_pairs(
        docs.filter(_has_words()), shingle_width, threshold_pct
    )
    doc_nodes = store(doc_nodes)
    docs_per_text = doc_nodes.groupBy("text_no").agg(F.count("*").alias("n_links"))
    symmetric_edges = edges.selectExpr(
        "stack(2, text_no, other_text_no, other_text_no, text_no) AS (text_no, partner)"
    )
    neighbor_counts = (
        docs_per_text.withColumn("n_links", col("n_links") - 1)
        .union(
            join_summary(symmetric_edges, docs_per_text, ["text_no"]).select(
                "partner", "n_links"
            )
        )
        .groupBy("text_no")
        .agg(F.sum("n_links").alias("n_links"))
    )
    docs_with_counts = join_summary(doc_nodes, neighbor_counts, ["text_no"]).select(
        "doc_id", "n_links"
    )
    return docs_with_counts.union(docs.filter(~_has_words()).select("doc_id", lit(0)))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_width: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILAR_PERCENT,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Null ids sort last, and ties are broken by row content. Rows with null or blank text aren't clustered and are kept,
    though rows with the same id and text are always deduplicated. The texts are shuffled once.
    """

    def build_row_key(digest: Column) -> Column:
        return concat(
            digest, coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
        )

    key_col = unique_column_name(docs, "identity")
    row_number_col = unique_column_name(docs, "copy_no")
    canonical_keys = (
        _compute_clusters(docs, shingle_width, threshold_pct)
        .withColumn(key_col, build_row_key(col("digest")))
        .groupBy("root", when(col("n_shingles") == 0, col("doc_id")))
        .agg(F.min(struct(isnull("doc_id"), "doc_id", key_col))[key_col].alias(key_col))
    )
    tiebreaker = to_json(
        struct(*[column(name) for name in docs.columns if name != "text"])
    )
    return (
        docs.withColumn(key_col, build_row_key(text_digest(col("text"))))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .filter(col(row_number_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )
