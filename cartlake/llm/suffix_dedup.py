"""Exact substring deduplication using a distributed sparse suffix array.

A byte is removed if it lies in a window of ``width`` bytes that also occurs earlier: in a document with a smaller id,
or earlier in the same one. Windows are matched against the original input and never cross document boundaries.

1. Each window is anchored at its minimizer, so equal windows get the same anchor. Adjacent windows mostly share one,
   and only the suffixes at anchors are sorted: about one in forty. Each stores the bytes of all its windows.
2. Suffixes are range-partitioned into buckets by prefix, using sampled range bounds. Keys are salted, so that suffixes
   with the same prefix are spread over as many buckets as needed.
3. Each bucket is sorted with multikey quicksort. Windows are equal if their suffixes have a long enough common
   prefix and match far enough before the anchor. Bytes are compared, never hashes.
4. Suffixes with the same prefix as one of their bucket's range bounds may have duplicates in other buckets. For each
   of their windows, the first occurrence in the bucket is compared with those of the other buckets.

Edge cases: a null text is treated as empty, and texts are never truncated. Null ids sort last. Different texts with
the same id are ordered by a hash of the text. Rows with the same id and text count as one document and all get the
same result. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    shiftleft,
    struct,
    xxhash64,
)

from cartlake.llm.arrays import (
    GOLDEN_RATIO,
    flatten_to_bytes,
    mix64,
    chunk_batch,
    concat_ranges,
    is_run_start,
    to_numpy,
)
from cartlake.llm.frames import choose_partition_count, store, total
from cartlake.llm.suffix_sort import (
    find_window_minimizers,
    is_repeat_occurrence,
    sort_with_common_prefixes,
)
from cartlake.operators.joins import join_summary
from cartlake.operators.ordered import with_row_index

WINDOW_BYTES = 100
BUCKET_BYTES = 3 * 2**20

# Each range bound takes 24 bytes, so this caps their broadcast at 400 MB. Beyond the cap, buckets get larger.
_MAX_BUCKETS = 2**24
_SAMPLES_PER_BUCKET = 32
_BUCKETS_PER_TASK = 6
_CHUNK_BYTES = 4 * 2**20
_CACHED_BYTES = 2**16
_SUFFIX_BATCH_SIZE = 2**17
_KEY_DTYPE = np.dtype("S24")
_SPAN_SCHEMA = "id bigint, tag bigint, start int, end int, window binary"


@dataclass(frozen=True)
class _Suffixes:
    """Record layout for anchored suffixes. ``context`` has the anchor in column ``width - lead`` and is zero-padded."""

    width: int

    @property
    def lead(self) -> int:
        return min(16, self.width)

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.width - self.lead

    @property
    def dtype(self) -> np.dtype:
        """Record dtype of a suffix, whose windows start ``nearest`` to ``farthest`` bytes before its ``anchor``.

        ``tail`` is the number of bytes after those windows that are covered by known duplicate windows.
        """
        position_fields = [("id", "<i8"), ("tag", "<i8"), ("anchor", "<i4")]
        extent_fields = [("nearest", "<i2"), ("farthest", "<i2"), ("tail", "<i4")]
        return np.dtype(
            [
                *position_fields,
                *extent_fields,
                ("context", "u1", self.reach + self.width),
            ]
        )

    def _runs(
        self, content: np.ndarray, bounds: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, ...]:
        """Return each anchor with its first and last window, for the windows that start in ``start .. end``."""
        anchors = find_window_minimizers(
            content[start : end + self.width - 1], self.width, self.lead
        )
        is_within_doc = np.ones(len(anchors) + 2 * self.width, bool)
        inner_bounds = bounds[
            np.searchsorted(bounds, start, "right") : np.searchsorted(
                bounds, end + self.width - 1
            )
        ]
        is_within_doc[
            concat_ranges(
                inner_bounds - start + 1, np.full(len(inner_bounds), self.width - 1)
            )
        ] = False
        windows = np.flatnonzero(is_within_doc[self.width : -self.width])
        is_first = is_run_start(anchors[windows])
        return (
            anchors[windows[is_first]] + np.int64(start),
            windows[is_first] + start,
            windows[np.roll(is_first, -1)] + start,
        )

    def _some_runs(
        self, content: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        window_count, buffered = len(content) - self.width + 1, []
        for start in range(0, window_count, _CACHED_BYTES):
            end = min(start + _CACHED_BYTES, window_count)
            buffered.append(np.stack(self._runs(content, bounds, start, end)))
            if (
                end == window_count
                or sum(runs.shape[1] for runs in buffered) >= _SUFFIX_BATCH_SIZE
            ):
                yield np.hstack(buffered)
                buffered = []

    def of(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the suffixes of the documents in batches of bounded size, regardless of text length."""
        content, bounds = flatten_to_bytes(docs["text"])
        padding = np.zeros(self.width, np.uint8)
        context_view = sliding_window_view(
            np.concatenate([padding, content, padding]), self.reach + self.width
        )
        for anchors, first_windows, last_windows in self._some_runs(content, bounds):
            doc_indices = np.searchsorted(bounds, anchors, "right") - 1
            suffixes = np.zeros(len(anchors), self.dtype)
            suffixes["id"], suffixes["tag"] = (
                to_numpy(docs, "id")[doc_indices],
                to_numpy(docs, "tag")[doc_indices],
            )
            suffixes["anchor"] = anchors - bounds[doc_indices]
            suffixes["nearest"], suffixes["farthest"] = (
                anchors - last_windows,
                anchors - first_windows,
            )
            offsets = np.arange(-self.reach, self.width, dtype=np.int16)
            context = context_view[anchors + self.lead]
            context *= offsets >= -suffixes["farthest"][:, None]
            context *= offsets < self.width - suffixes["nearest"][:, None]
            suffixes["context"] = context
            yield _collapse_periodic_runs(suffixes, doc_indices)

    def salts(self, suffixes: np.ndarray) -> np.ndarray:
        positions = suffixes["tag"] + suffixes["anchor"]
        return mix64(
            suffixes["id"].astype(np.uint64) * GOLDEN_RATIO
            + positions.astype(np.uint64)
        )

    def keys(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the range partitioning key of each suffix: its prefix followed by its salt."""
        keys = np.zeros((len(suffixes), _KEY_DTYPE.itemsize), np.uint8)
        keys[:, : self.lead] = suffixes["context"][:, self.reach : self.width]
        keys.view(np.uint64)[:, -1] = self.salts(suffixes)
        return keys.view(_KEY_DTYPE).ravel()


def _collapse_periodic_runs(
    suffixes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Keep the first two suffixes in each run of equal ones. Text with a short period produces one per period.

    The second duplicates the first, so its bytes are always removed. Its ``tail`` covers the rest of the run.
    """
    differs = (
        is_run_start(doc_indices)
        | is_run_start(suffixes["nearest"])
        | is_run_start(suffixes["farthest"])
    )
    candidates = np.flatnonzero(~differs)
    differs[candidates] = (
        suffixes["context"][candidates] != suffixes["context"][candidates - 1]
    ).any(axis=1)
    keep_idx = np.flatnonzero(differs | np.roll(differs, 1))
    if len(keep_idx) == len(suffixes):
        return suffixes
    suffixes["tail"][keep_idx] = (
        suffixes["anchor"][np.append(keep_idx[1:], len(suffixes)) - 1]
        - suffixes["anchor"][keep_idx]
    )
    return suffixes.take(keep_idx)


def _distinct_suffixes(
    batches: Iterator[pa.RecordBatch], layout: _Suffixes
) -> Iterator[np.ndarray]:
    """Yield the suffixes of a task's documents, deduplicating rows by id and text within each batch."""
    for batch in batches:
        doc_keys = np.stack([to_numpy(batch, "id"), to_numpy(batch, "tag")], axis=1)
        unique_idx = np.unique(doc_keys, axis=0, return_index=True)[1]
        for docs in chunk_batch(
            batch.take(unique_idx) if len(unique_idx) < len(batch) else batch,
            "text",
            _CHUNK_BYTES,
        ):
            yield from layout.of(docs)


def _sample_keys(
    batches: Iterator[pa.RecordBatch], layout: _Suffixes, gap: float
) -> Iterator[pa.RecordBatch]:
    """Yield the suffix keys of randomly sampled windows, about one per ``gap`` bytes of text."""
    for batch in batches:
        content, bounds = flatten_to_bytes(batch["text"])
        rng = np.random.default_rng(to_numpy(batch, "tag")[:8].astype(np.uint32))
        starts = rng.integers(len(content) + 1, size=rng.poisson(len(content) / gap))
        starts = starts[
            np.searchsorted(bounds, starts, "right")
            == np.searchsorted(bounds, starts + layout.width)
        ]
        windows = [content[start : start + layout.width].tobytes() for start in starts]
        random_ids = rng.integers(2**31, size=len(windows))
        sampled = pa.record_batch(
            {
                "id": random_ids,
                "tag": random_ids,
                "text": pa.array(windows, pa.binary()),
            }
        )
        for suffixes in layout.of(sampled):
            yield pa.record_batch(
                {"key": pa.array(layout.keys(suffixes).tolist(), pa.binary())}
            )


def _compute_range_bounds(
    docs: DataFrame, layout: _Suffixes, bucket_bytes: int
) -> np.ndarray:
    total_bytes = total(docs, octet_length("text"))
    num_buckets = min(
        choose_partition_count(docs.sparkSession, total_bytes, bucket_bytes),
        _MAX_BUCKETS,
    )
    gap = max(total_bytes / (num_buckets * _SAMPLES_PER_BUCKET), 1)
    sample = store(
        docs.mapInArrow(
            lambda batches: _sample_keys(batches, layout, gap), "key binary"
        )
    )
    ranked, _ = with_row_index(sample, ["key"], "rank")
    boundary_keys = ranked.filter((col("rank") + 1) % _SAMPLES_PER_BUCKET == 0).select(
        "key"
    )
    return np.sort(np.array(boundary_keys.toArrow()["key"].to_pylist(), _KEY_DTYPE))


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch], layout: _Suffixes, range_bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Range-partition the suffixes into compressed blocks, one per suffix batch and bucket."""
    codec = pa.Codec("zstd", compression_level=1)
    for suffixes in _distinct_suffixes(batches, layout):
        buckets = np.searchsorted(range_bounds, layout.keys(suffixes))
        order = np.argsort(buckets, kind="stable")
        bucket_starts = np.flatnonzero(is_run_start(buckets[order]))
        groups = [
            suffixes.take(indices) for indices in np.split(order, bucket_starts)[1:]
        ]
        blocks = [
            b"".join(group[name].tobytes() for name in layout.dtype.names)
            for group in groups
        ]
        yield pa.record_batch(
            {
                "bucket": buckets[order[bucket_starts]].astype(np.int32),
                "count": np.diff(bucket_starts, append=len(order)),
                "parcel": pa.array(
                    [codec.compress(block, asbytes=True) for block in blocks],
                    pa.binary(),
                ),
            }
        )


def _decompress_suffixes(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress a bucket's suffixes and sort them by position in the corpus."""
    counts = blocks["count"].to_pylist()
    codec = pa.Codec("zstd")
    suffixes = np.empty(sum(counts), dtype)
    write_pos = 0
    for count, block in zip(counts, blocks["parcel"], strict=True):
        content = codec.decompress(block.as_buffer(), count * dtype.itemsize)
        for name, (field, offset) in dtype.fields.items():
            suffixes[name][write_pos : write_pos + count] = np.frombuffer(
                content, field, count, count * offset
            )
        write_pos += count
    order = np.lexsort([suffixes[name] for name in ("anchor", "tag", "id")])
    return suffixes.take(order)


def _search_bucket(
    blocks: pa.Table, layout: _Suffixes, range_bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within a bucket, and the windows that need a cross-bucket comparison."""
    suffixes = _decompress_suffixes(blocks, layout.dtype)
    bucket = blocks["bucket"][0].as_py()
    right_context = suffixes["context"][:, layout.reach :]
    at_boundary = np.zeros(len(suffixes), bool)
    for bound in (
        range_bounds[max(bucket - 1, 0) : bucket + 1]
        .view(np.uint8)
        .reshape(-1, _KEY_DTYPE.itemsize)
    ):
        at_boundary |= (right_context[:, : layout.lead] == bound[: layout.lead]).all(
            axis=1
        )

    order, lcp = sort_with_common_prefixes(right_context)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    max_lcp = np.where(
        at_boundary, layout.width, np.maximum(lcp, np.roll(lcp, -1))[rank]
    )
    candidates = np.flatnonzero(max_lcp >= layout.width - suffixes["farthest"])
    suffixes = suffixes.take(candidates)
    rank = rank[candidates]
    max_lcp = max_lcp[candidates]
    at_boundary = at_boundary[candidates]
    left_order, left_lcp = sort_with_common_prefixes(
        suffixes["context"][:, : layout.reach][:, ::-1]
    )
    left_rank = np.argsort(left_order)
    # A duplicate row processed by two tasks emits the same positions twice.
    position = np.cumsum(
        is_run_start(suffixes["id"])
        | is_run_start(suffixes["tag"])
        | is_run_start(suffixes["anchor"])
    )

    min_offset = np.maximum(suffixes["nearest"], layout.width - max_lcp)
    max_offset = suffixes["farthest"].copy()
    first_repeat, last_repeat = np.full((2, len(suffixes)), -1)
    for offset in range(layout.reach + 1):
        active_idx = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        right_group = np.cumsum(lcp < layout.width - offset)[rank[active_idx]]
        left_group = np.cumsum(left_lcp < offset)[left_rank[active_idx]]
        is_repeat = is_repeat_occurrence(
            right_group << 32 | left_group, position[active_idx]
        )
        repeat_idx = active_idx[is_repeat]
        first_repeat[repeat_idx] = offset
        last_repeat[repeat_idx[last_repeat[repeat_idx] < 0]] = offset
        if len(
            boundary_suffixes := suffixes.take(
                active_idx[~is_repeat & at_boundary[active_idx]]
            )
        ):
            windows = boundary_suffixes["context"][:, layout.reach - offset :][
                :, : layout.width
            ]
            yield _build_span_batch(
                boundary_suffixes,
                offset,
                offset,
                layout.width,
                [row.tobytes() for row in windows],
            )
    matched = np.flatnonzero(first_repeat >= 0)
    yield _build_span_batch(
        suffixes.take(matched),
        first_repeat[matched],
        last_repeat[matched],
        layout.width,
        [None] * len(matched),
    )


def _build_span_batch(
    suffixes: np.ndarray,
    first_offset: np.ndarray | int,
    last_offset: np.ndarray | int,
    width: int,
    windows: list[bytes | None],
) -> pa.RecordBatch:
    """Build each suffix's span over the windows starting ``first_offset`` to ``last_offset`` bytes before its anchor."""
    return pa.record_batch(
        {
            "id": suffixes["id"].copy(),
            "tag": suffixes["tag"].copy(),
            "start": (suffixes["anchor"] - first_offset).astype(np.int32),
            "end": (suffixes["anchor"] - last_offset + width + suffixes["tail"]).astype(
                np.int32
            ),
            "window": pa.array(windows, pa.binary()),
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for docs in chunk_batch(batch, "text", _CHUNK_BYTES):
            texts = docs["text"].cast(pa.binary()).to_pylist()
            sizes = [len(text) for text in texts]
            removed = [[] for _ in texts]
            for row in np.flatnonzero(docs["spans"].is_valid()):
                spans = np.sort(docs["spans"][row].values.to_numpy())
                starts = spans >> 32
                ends = np.maximum.accumulate(spans & 0xFFFFFFFF)
                is_new_span = np.append(True, starts[1:] > ends[:-1])
                starts = starts[is_new_span].tolist()
                ends = ends[np.roll(is_new_span, -1)].tolist()
                removed[row] = list(zip(starts, ends, strict=True))
                retained_spans = zip([0, *ends], [*starts, sizes[row]], strict=True)
                texts[row] = b"".join(
                    texts[row][start:end] for start, end in retained_spans
                )
            columns = [
                pa.array(sizes, pa.int64()),
                pa.array(removed, spans_type),
                pa.array(texts, pa.binary()),
            ]
            yield pa.record_batch(
                [docs["doc_id"], *columns], ["doc_id", "n_bytes", "removed", "kept"]
            )


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans, and the ``kept`` bytes.

    Spans are zero-based UTF-8 byte offsets with an exclusive ``end``. They can split a character, so ``kept`` is binary.
    A bucket holds the suffixes of about ``bucket_bytes`` of text, and uses roughly 25 times that in memory.
    """
    if not 8 <= width <= 2**14:
        raise ValueError("width must be from 8 to 16,384 bytes")
    layout = _Suffixes(width)
    text = coalesce("text", lit(""))
    keyed_docs = docs.select(
        "doc_id",
        coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("id"),
        xxhash64(text).alias("tag"),
        text.alias("text"),
    )
    texts = keyed_docs.drop("doc_id")
    range_bounds = docs.sparkSession.sparkContext.broadcast(
        _compute_range_bounds(texts, layout, bucket_bytes)
    )
    blocks = texts.mapInArrow(
        lambda batches: _partition_suffixes(batches, layout, range_bounds.value),
        "bucket int, count bigint, parcel binary",
    )

    def find_duplicates(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_bucket(pa.Table.from_batches(bucket), layout, range_bounds.value)

    num_tasks = choose_partition_count(
        docs.sparkSession, len(range_bounds.value) + 1, _BUCKETS_PER_TASK
    )
    bucket_spans = store(
        blocks.repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_duplicates, _SPAN_SCHEMA)
    )

    boundary_windows = bucket_spans.filter("window IS NOT NULL").withColumn(
        "place", struct("id", "tag", "start")
    )
    earliest = boundary_windows.groupBy("window").agg(F.min("place").alias("earliest"))
    cross_bucket_spans = (
        join_summary(boundary_windows, earliest, ["window"])
        .filter("place > earliest")
        .select(bucket_spans.columns)
    )
    spans = (
        bucket_spans.filter("window IS NULL")
        .union(cross_bucket_spans)
        .groupBy("id", "tag")
        .agg(
            collect_set(shiftleft(col("start").cast("bigint"), 32) + col("end")).alias(
                "spans"
            )
        )
    )
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, "
        "removed array<struct<start: bigint, end: bigint>>, kept binary"
    )
    joined = join_summary(keyed_docs, spans, ["id", "tag"], "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(_remove_spans, schema)
