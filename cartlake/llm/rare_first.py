"""Shingle sets sorted by ascending global document frequency.

Distinct texts are hash-partitioned into blocks. Each block emits one partial document count per shingle and receives
the global counts of the non-unique shingles. A shingle that appears in every text therefore costs one entry per block,
while the many that occur only once cost four bytes each and need no count sent back.

Shingles are counted by a fingerprint of their hash, so a collision slightly overestimates both frequencies. The order
is still consistent across all texts, which is all that prefix filtering requires.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from cartlake.llm.arrays import (
    sizes_to_offsets,
    pack_by_key,
    split_bytes,
    is_run_start,
    to_numpy,
    unpack,
)
from cartlake.llm.frames import choose_partition_count, store, total
from cartlake.llm.words import shingle_sets

BLOCK_BYTES = 6 * 2**20

_COUNT_SCHEMA = "bucket bigint, block bigint, fingerprints binary, counts binary"
_SHINGLE_SET_SCHEMA = "digest binary, size bigint, shingles binary, counts binary"
_FINGERPRINT_BITS = np.uint64(32)


def text_digest(text: Column) -> Column:
    """Return the text's SHA-256 digest for use as a join key. Null is treated as empty."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def _count_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build aggregation keys with the bucket ID in the upper 32 bits and the fingerprint in the lower 32."""
    return (
        (shingles >> _FINGERPRINT_BITS) * np.uint64(n_buckets)
        >> _FINGERPRINT_BITS
        << _FINGERPRINT_BITS
    ) | shingles.astype(np.uint32)


def _count_block_shingles(block: pa.Table, width: int, n_buckets: int) -> pa.Table:
    keys = np.sort(_count_keys(shingle_sets(block["text"], width)[0], n_buckets))
    run_starts = np.flatnonzero(is_run_start(keys))
    counts = np.diff(run_starts, append=len(keys)).astype(np.uint32)
    keys = keys[run_starts]
    bucket_ids, packed = pack_by_key(
        keys >> _FINGERPRINT_BITS, fingerprints=keys.astype(np.uint32), counts=counts
    )
    return pa.table(
        {
            "bucket": bucket_ids,
            "block": np.full(len(bucket_ids), block["block"][0].as_py()),
            **packed,
        }
    )


def _aggregate_bucket_counts(reports: pa.Table) -> pa.Table:
    fingerprints, sizes = unpack(reports["fingerprints"], np.uint32)
    indexed_keys = np.sort(
        fingerprints.astype(np.uint64) << _FINGERPRINT_BITS
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    run_starts = np.flatnonzero(is_run_start(indexed_keys >> _FINGERPRINT_BITS))
    sums = np.add.reduceat(
        unpack(reports["counts"], np.uint32)[0][order], run_starts, dtype=np.int64
    )
    totals = np.repeat(
        np.minimum(sums, 2**32 - 1).astype(np.uint32),
        np.diff(run_starts, append=len(order)),
    )
    shared_idx = order[totals > 1]
    source_blocks = np.repeat(to_numpy(reports, "block"), sizes)[shared_idx]
    block_ids, packed = pack_by_key(
        source_blocks, fingerprints=fingerprints[shared_idx], counts=totals[totals > 1]
    )
    return pa.table(
        {
            "bucket": np.full(len(block_ids), reports["bucket"][0].as_py()),
            "block": block_ids,
            **packed,
        }
    )


def _sort_block_shingles(
    block: pa.Table,
    global_counts: pa.Table,
    width: int,
    n_buckets: int,
    threshold_pct: int,
) -> pa.Table:
    global_counts = global_counts.sort_by("bucket")
    fingerprints, bucket_sizes = unpack(global_counts["fingerprints"], np.uint32)
    shared_keys = (
        np.repeat(to_numpy(global_counts, "bucket"), bucket_sizes).astype(np.uint64)
        << _FINGERPRINT_BITS
        | fingerprints
    )
    shingles, sizes = shingle_sets(block["text"], width)
    keys = _count_keys(shingles, n_buckets)
    text_idx = np.repeat(np.arange(len(sizes)), sizes)
    positions = np.searchsorted(shared_keys, keys)
    is_shared = np.append(shared_keys, ~np.uint64(0))[positions] == keys

    shared_sizes = np.bincount(text_idx[is_shared], minlength=len(sizes))
    is_candidate = 100 * shared_sizes >= threshold_pct * sizes
    selected_idx = np.flatnonzero(is_shared & is_candidate[text_idx])
    counts = unpack(global_counts["counts"], np.uint32)[0][positions[selected_idx]]
    order = np.argsort(text_idx[selected_idx] << 32 | counts, kind="stable")
    split_by_text = partial(
        split_bytes, bounds=sizes_to_offsets(shared_sizes * is_candidate)
    )
    return pa.table(
        {
            "digest": block["digest"],
            "size": sizes,
            "shingles": split_by_text(shingles[selected_idx[order]]),
            "counts": split_by_text(counts[order]),
        }
    )


def build_shingle_sets(docs: DataFrame, width: int, threshold_pct: int) -> DataFrame:
    """Materialize one row per distinct text with its ``digest``, a unique ``node`` ID and its shingle set ``size``.

    ``shingles`` packs the 64-bit hashes of the shingles that may occur in other texts, sorted by their 32-bit
    ``counts`` and then by hash. The omitted shingles are unique to the text, so they sort first and can never match.
    Both columns are empty if a text shares too few shingles to reach ``threshold_pct`` similarity with any other.
    """
    n_partitions = choose_partition_count(
        docs.sparkSession, total(docs, octet_length("text")), BLOCK_BYTES
    )
    blocks = (
        docs.select(coalesce("text", lit("")).alias("text"))
        .groupBy(pmod(xxhash64("text"), lit(n_partitions)).alias("block"))
        .agg(explode(collect_set("text")).alias("text"))
    )
    partial_counts = blocks.groupBy("block").applyInArrow(
        lambda block: _count_block_shingles(block, width, n_partitions), _COUNT_SCHEMA
    )
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, _COUNT_SCHEMA
    )
    sorted_sets = (
        blocks.withColumn("digest", text_digest(col("text")))
        .groupBy("block")
        .cogroup(global_counts.groupBy("block"))
        .applyInArrow(
            lambda block, counts: _sort_block_shingles(
                block, counts, width, n_partitions, threshold_pct
            ),
            _SHINGLE_SET_SCHEMA,
        )
    )
    return store(sorted_sets.withColumn("node", monotonically_increasing_id()))
