"""Detect benchmark contamination: exact or approximate matches of benchmark items in documents.

Every window of every text is embedded and hashed (see ``cgk``). Independent CGK random walks are added until they
reach the target recall on randomly edited copies of the items. Their recall drops as the edit rate grows, so a filter
that counts exactly matching item pieces (see ``pieces``) supplies the remaining candidates within the reported edit
rate. False positives are pruned in batches (see ``screening``) and the rest are verified by exact edit distance, so
the output has no false positives. Only the index is broadcast; the documents are not shuffled.

Texts and items are compared as UTF-8 bytes, after lowercasing and collapsing ASCII whitespace runs to a single space.

Edge cases: null and empty texts match nothing, and texts are never truncated. Items that are null or shorter than
``min_item_bytes`` are skipped, as they can't be distinguished from ordinary prose. Duplicate rows are each reported,
null ids are passed through, and other columns are ignored. An empty benchmark produces no matches.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, array_sort, array_union, arrow_udf, size

from cartlake.llm.arrays import (
    sizes_to_offsets,
    flatten_to_bytes,
    chunk_batch,
    is_run_start,
)
from cartlake.llm.cgk import CgkEmbedding, period_for, substring_distance
from cartlake.llm.frames import iter_bounded_batches, unique_column_name, store
from cartlake.llm.pieces import PieceFilter
from cartlake.llm.screening import may_contain
from cartlake.llm.words import is_white_space
from cartlake.operators.rows import compute_once

_CHUNK_BYTES = 8 * 2**20
_LSH_TABLES_PER_EMBEDDING = 4
_RECALL_SAMPLE_SIZE = 1000
_REGION_BATCH_SIZE = 2**13
_LEAKS_TYPE = "array<struct<item_id: bigint, edits: int>>"


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and search limits for leak detection."""

    edit_rate: float = 0.05
    """The walks are tuned for matches with up to this many edits per item byte."""
    target_recall: float = 0.95
    """Recall that the walks alone must reach at ``edit_rate``."""
    reported_edit_rate: float = 0.15
    """Every match within this rate, or within ``edit_rate`` if that is higher, is reported."""
    max_walks: int = 64
    """Indexing raises ``ValueError`` if this many walks don't reach the target recall."""
    min_item_bytes: int = 16
    slice_bytes: int = 2**19
    """Maximum bytes of item text to index and broadcast at once. Larger benchmarks take one pass per slice."""
    seed: int = 0


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse whitespace, returning the concatenated bytes and their boundary offsets."""
    content, bounds = flatten_to_bytes(pc.utf8_lower(texts))
    is_space = is_white_space(content)
    is_extra_space = np.zeros(len(content) + 1, bool)
    is_extra_space[1:-1] = is_space[1:] & is_space[:-1]
    is_extra_space[bounds] = False
    normalized = np.maximum(content, is_space * np.uint8(0x20))
    return normalized[~is_extra_space[:-1]], bounds - np.searchsorted(
        np.flatnonzero(is_extra_space), bounds
    )


def _apply_random_edits(
    item: bytes, edit_rate: float, rng: np.random.Generator
) -> bytes:
    edited = bytearray(item)
    for n_deleted, n_inserted in rng.choice(
        [(1, 0), (0, 1), (1, 1)], int(len(item) * edit_rate)
    ):
        edit_pos = rng.integers(len(edited))
        source_pos = rng.integers(len(item))
        edited[edit_pos : edit_pos + n_deleted] = item[
            source_pos : source_pos + n_inserted
        ]
    return bytes(edited)


class ItemIndex:
    """Index of items with the same period: enough walks to reach the target recall, plus a filter for their misses."""

    def __init__(
        self,
        ids_by_item: dict[bytes, list[int | None]],
        period: int,
        config: MatchConfig,
    ):
        self._items = list(ids_by_item)
        self._ids = list(ids_by_item.values())
        max_edit_rate = max(config.edit_rate, config.reported_edit_rate)
        self._lengths = np.array([len(item) for item in self._items])
        self._allowed = (self._lengths * max_edit_rate).astype(np.int64)
        self._pieces = PieceFilter(self._items, max_edit_rate)
        self.walks: list[CgkEmbedding] = []

        rng = np.random.default_rng([config.seed, period])
        sampled_indices = rng.integers(len(self._items), size=_RECALL_SAMPLE_SIZE)
        samples = [
            _apply_random_edits(self._items[i], config.edit_rate, rng)
            for i in sampled_indices
        ]
        content = np.frombuffer(b"".join(samples), np.uint8)
        bounds = sizes_to_offsets([len(sample) for sample in samples])
        is_found = np.zeros(len(samples), bool)
        while not self.walks or is_found.mean() < config.target_recall:
            if len(self.walks) == config.max_walks:
                raise ValueError(
                    f"{len(self.walks)} walks reach a recall of only {is_found.mean():.3f}"
                )
            self.walks.append(
                CgkEmbedding(self._items, period, _LSH_TABLES_PER_EMBEDDING, rng)
            )
            sample_idx, item_idx, _ = self._candidates(self.walks[-1:], content, bounds)
            is_found[sample_idx[item_idx == sampled_indices[sample_idx]]] = True
        self.recall = float(is_found.mean())

    def _candidates(
        self,
        matchers: Sequence[CgkEmbedding | PieceFilter],
        content: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Return collisions as a 3 x N array of text index, item index and content offset, sorted by item and offset.

        Only the first and last collision in each item-length bucket are kept, since their regions cover the rest.
        """
        positions, item_idx = np.hstack(
            [matcher.collisions(content) for matcher in matchers]
        )
        item_idx, positions = np.divmod(np.unique(item_idx << 32 | positions), 2**32)
        text_idx = np.searchsorted(bounds, positions, "right") - 1
        is_first = (
            is_run_start(item_idx)
            | is_run_start(text_idx)
            | is_run_start(positions // self._lengths[item_idx])
        )
        return np.stack([text_idx, item_idx, positions])[
            :, is_first | np.roll(is_first, -1)
        ]

    def _regions(self, content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Merge overlapping ranges around collisions into sorted rows of (text index, item index, start, end)."""
        text_idx, item_idx, positions = self._candidates(
            [*self.walks, self._pieces], content, bounds
        )
        radius = (self._lengths + self._allowed)[item_idx]
        starts = np.maximum(positions - radius, bounds[text_idx])
        ends = np.minimum(positions + radius, bounds[text_idx + 1])
        is_first = (
            is_run_start(item_idx)
            | is_run_start(text_idx)
            | (starts > np.roll(ends, 1))
        )
        return np.column_stack(
            [
                text_idx[is_first],
                item_idx[is_first],
                starts[is_first],
                ends[np.roll(is_first, -1)],
            ]
        )

    def _hopeful_regions(
        self, content: np.ndarray, bounds: np.ndarray
    ) -> Iterator[list[int]]:
        regions = self._regions(content, bounds)
        for batch in np.split(
            regions, range(_REGION_BATCH_SIZE, len(regions), _REGION_BATCH_SIZE)
        ):
            yield from batch[
                may_contain(self._items, self._allowed, content, batch[:, 1:])
            ].tolist()

    def leaks(
        self, content: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int | None, int]]:
        """Yield verified matches as (text index, item id, minimum edit distance)."""
        for (text_idx, item_idx), regions in groupby(
            self._hopeful_regions(content, bounds), itemgetter(0, 1)
        ):
            pattern, max_edits = self._items[item_idx], int(self._allowed[item_idx])
            edits = min(
                substring_distance(pattern, content[start:end].tobytes(), max_edits)
                for *_, start, end in regions
            )
            if edits <= max_edits:
                yield from (
                    (text_idx, item_id, edits) for item_id in self._ids[item_idx]
                )


def index_items(items: Sequence[Row], config: MatchConfig) -> list[ItemIndex]:
    """Group (``item_id``, ``text``) rows by the period for their length, and build one index per period."""
    content, bounds = normalize_texts(
        pa.array([row.text for row in items], pa.string())
    )
    by_period: dict[int, dict[bytes, list[int | None]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for row, start, end in zip(items, bounds, bounds[1:], strict=False):
        item = content[start:end].tobytes().strip()
        if item and len(item) >= config.min_item_bytes:
            by_period[period_for(len(item))][item].append(row.item_id)
    return [
        ItemIndex(dict(sorted(group.items())), period, config)
        for period, group in sorted(by_period.items())
    ]


def _find_leaks(texts: pa.Array, indexes: Sequence[ItemIndex]) -> pa.Array:
    all_leaks = []
    for chunk in chunk_batch(pa.record_batch({"text": texts}), "text", _CHUNK_BYTES):
        content, bounds = normalize_texts(chunk["text"])
        chunk_leaks = [[] for _ in range(len(chunk))]
        for index in indexes:
            for text_idx, item_id, edits in index.leaks(content, bounds):
                chunk_leaks[text_idx].append((item_id, edits))
        all_leaks += chunk_leaks
    return pa.array(
        all_leaks, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
    )


def _add_leaks(
    docs_df: DataFrame, leaks_col: str, indexes: Sequence[ItemIndex]
) -> DataFrame:
    broadcast_indexes = docs_df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(indexes)
    )

    @arrow_udf(_LEAKS_TYPE)
    def detect_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_indexes = cloudpickle.loads(broadcast_indexes.value)
        return (_find_leaks(texts, local_indexes) for texts in batches)

    return compute_once(
        docs_df, leaks_col, array_sort(array_union(leaks_col, detect_leaks("text")))
    )


def with_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    leaks_col: str = "leaks",
) -> DataFrame:
    """Add the benchmark items found in each ``text`` as a sorted array of (``item_id``, ``edits``).

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. If ``leaks_col`` already exists, it is overwritten.
    """
    if not 0 <= config.edit_rate < 1:
        raise ValueError("edit_rate must be at least 0 and below 1")
    if config.reported_edit_rate >= 1:
        raise ValueError("reported_edit_rate must be below 1")
    items_df = benchmark_df.select("item_id", "text").filter("text IS NOT NULL")
    docs_df = docs_df.withColumn(leaks_col, array().cast(_LEAKS_TYPE))
    for batch_idx, rows in enumerate(
        iter_bounded_batches(
            items_df, lambda row: len(row.text.encode()) + 8, config.slice_bytes
        )
    ):
        # Materialize the previous pass so that the indexes of different passes aren't in memory at the same time.
        docs_df = _add_leaks(
            store(docs_df) if batch_idx else docs_df,
            leaks_col,
            index_items(rows, config),
        )
    return docs_df


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all input columns."""
    leaks_col = unique_column_name(docs_df, "leaks")
    return (
        with_leaks(docs_df, benchmark_df, config, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )
