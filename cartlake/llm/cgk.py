"""Approximate substring matching within a single task, using CGK embeddings and bit-sampling LSH.

A CGK random walk (Chakraborty et al., 2016) emits the current byte, then advances if a random bit determined by the
step and byte is set. Walks over strings that are a few edits apart quickly resynchronize, so a small edit distance
maps to a small Hamming distance, and a few sampled coordinates form a locality-sensitive hash.

The random bits repeat with a short period, so a single walk over a text embeds all of its windows: each period
starts a new window at the walk's current position. The trade-off is that each item must be indexed at every offset
where such a window can start within it.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cartlake.llm.arrays import sizes_to_offsets, concat_ranges

_MAX_PERIOD = 32
_LANES = 4096
_STEPS_PER_BYTE = 1.5
_FILTER_BITS = 19
_CACHED_PERIODS = 16
# Approximate collision entropy per byte of prose, and a false positive budget of one in 2**20 windows per table.
_BITS_PER_SAMPLE = 3.6
_SPARE_BITS = 20


def period_for(length: int) -> int:
    """Choose a walk period short enough that a window starts within the first half of an item of this length."""
    return min(_MAX_PERIOD, 2 ** max(length.bit_length() - 2, 0))


def _window_for(length: int, period: int) -> int:
    """Return the window size: the item bytes guaranteed to remain from its start, rounded down to a power of two."""
    return 2 ** ((length - period + 1).bit_length() - 1)


def _signatures(
    embedding: np.ndarray, coordinates: np.ndarray, num_windows: int, period: int
) -> np.ndarray:
    """Hash the sampled coordinates to 32 bits per window and lane, folding every fourth one into the same byte."""
    signatures = np.zeros((num_windows, embedding.shape[1]), np.uint32)
    for byte_index in range(4):
        hash_byte = np.zeros(signatures.shape, np.uint8)
        for coordinate in coordinates[byte_index::4].tolist():
            hash_byte *= 27
            hash_byte += embedding[
                coordinate : coordinate + num_windows * period : period
            ]
        signatures <<= 8
        signatures |= hash_byte
    signatures *= 0x9E3779B1
    return signatures.ravel()


def _filter_slots(signatures: np.ndarray) -> np.ndarray:
    return signatures >> (32 - _FILTER_BITS)


@dataclass(frozen=True)
class _LshTable:
    """LSH table for one set of sampled coordinates, holding sorted item window signatures and their item indices."""

    coordinates: np.ndarray
    signatures: np.ndarray
    items: np.ndarray

    def look_up(
        self, embedding: np.ndarray, num_windows: int, period: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window and item indices for signature collisions. Windows are numbered by period, then lane."""
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[_filter_slots(self.signatures)] = True
        for offset in range(0, num_windows, _CACHED_PERIODS):
            batch_size = min(_CACHED_PERIODS, num_windows - offset)
            signatures = _signatures(
                embedding[offset * period :], self.coordinates, batch_size, period
            )
            candidates = np.flatnonzero(
                prefilter.take(_filter_slots(signatures), mode="wrap")
            )
            starts = np.searchsorted(self.signatures, signatures[candidates])
            is_match = (
                self.signatures.take(starts, mode="clip") == signatures[candidates]
            )
            if is_match.any():
                candidates = candidates[is_match]
                starts = starts[is_match]
                counts = (
                    np.searchsorted(self.signatures, signatures[candidates], "right")
                    - starts
                )
                yield np.repeat(candidates, counts) + offset * embedding.shape[
                    1
                ], self.items[concat_ranges(starts, counts)]


class CgkEmbedding:
    """A random CGK embedding with multiple LSH tables indexing the windows of items that share a period.

    An exact copy of an item always collides, because the first table for each window size samples only steps that
    are guaranteed to stay within the item.
    """

    def __init__(
        self,
        items: Sequence[bytes],
        period: int,
        num_tables: int,
        rng: np.random.Generator,
    ):
        self._period = period
        self._factors = rng.integers(128, size=period, dtype=np.uint8) * 2 + 1
        self._offsets = rng.integers(256, size=period, dtype=np.uint8)
        self._tables: list[_LshTable] = []
        data = np.frombuffer(b"".join(items), np.uint8)
        lengths = np.array([len(item) for item in items])
        bounds = sizes_to_offsets(lengths)
        widths = np.array([_window_for(len(item), period) for item in items])
        for width in np.unique(widths).tolist():
            item_indices = np.flatnonzero(widths == width)
            window_counts = lengths[item_indices] - width + 1
            starts = concat_ranges(bounds[item_indices], window_counts)
            num_samples = math.ceil(
                (math.log2(len(starts)) + _SPARE_BITS) / _BITS_PER_SAMPLE
            )
            spans = [width] + [int(width * _STEPS_PER_BYTE)] * (num_tables - 1)
            self._add_tables(
                data,
                bounds,
                starts,
                [_sample_stratified(span, num_samples, rng) for span in spans],
            )

    def _step(
        self, data: np.ndarray, positions: np.ndarray, step: int, symbols: np.ndarray
    ) -> None:
        """Emit the byte at each position and advance if its random bit is set. A period's last step always advances."""
        data.take(positions, out=symbols, mode="clip")
        phase = step % self._period
        positions += (
            1
            if phase == self._period - 1
            else (symbols * self._factors[phase] + self._offsets[phase]) >> 7
        )

    def _add_tables(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        starts: np.ndarray,
        coordinate_sets: list,
    ) -> None:
        """Embed the windows at ``starts`` in the concatenated items and build one LSH table per coordinate set."""
        item_indices = np.searchsorted(bounds, starts, "right") - 1
        ends = bounds[item_indices + 1]
        sampled_steps = np.unique(np.concatenate(coordinate_sets))
        sampled = np.empty((len(sampled_steps), len(starts)), np.uint8)
        in_bounds = np.empty(sampled.shape, bool)
        positions = starts.copy()
        row = 0
        for step in range(sampled_steps[-1] + 1):
            np.less(positions, ends, out=in_bounds[row])
            self._step(data, positions, step, sampled[row])
            row += step == sampled_steps[row]
        for coordinates in coordinate_sets:
            rows = np.searchsorted(sampled_steps, coordinates)
            valid = np.flatnonzero(in_bounds[rows[-1]])
            entries = np.unique(
                _signatures(sampled, rows, 1, 1)[valid].astype(np.int64) << 31
                | item_indices[valid]
            )
            if len(entries):
                signatures, entry_items = (
                    part.astype(np.uint32) for part in np.divmod(entries, 2**31)
                )
                self._tables.append(_LshTable(coordinates, signatures, entry_items))

    def collisions(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of text windows that collide with an item window, and those items' indices.

        The text is split into lanes that advance in lockstep. Each overlaps the next until its last window ends.
        """
        period = self._period
        max_coordinate = max(table.coordinates[-1] for table in self._tables)
        lane_bytes = max(math.ceil(len(data) / _LANES), max_coordinate + 1)
        positions = np.arange(0, len(data), lane_bytes)
        end_positions = np.minimum(positions + lane_bytes + period, len(data))
        window_starts, period_embeddings = [], []
        lookahead = sliding_window_view(
            np.append(data, np.resize(data[-1:], period)), period
        )
        lane_starts = np.arange(len(positions)) * period

        def embed_next_period() -> None:
            # Lanes are far apart in memory. Gather the bytes reachable in this period so they stay in the CPU cache.
            buffer = lookahead[np.minimum(positions, len(data))].ravel()
            buffer_positions = lane_starts.copy()
            period_embeddings.append(np.empty((period, len(positions)), np.uint8))
            for step, symbols in enumerate(period_embeddings[-1]):
                self._step(buffer, buffer_positions, step, symbols)
            positions[:] += buffer_positions - lane_starts

        while (positions < end_positions).any():
            window_starts.append(positions.copy())
            embed_next_period()
        for _ in range(max_coordinate // period + 1):
            embed_next_period()
        embedding = np.concatenate(period_embeddings)
        starts = np.array(window_starts, np.int64).ravel()
        hits = [
            hit
            for table in self._tables
            for hit in table.look_up(embedding, len(window_starts), period)
        ]
        window_indices, item_indices = np.hstack([np.zeros((2, 0), np.int64), *hits])
        in_bounds = starts[window_indices] < len(data)
        return starts[window_indices[in_bounds]], item_indices[in_bounds]


def _sample_stratified(
    span: int, num_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample one coordinate per stratum of the span, since adjacent coordinates often repeat the same byte."""
    edges = np.linspace(0, span, min(num_samples, span) + 1).astype(np.int64)
    return rng.integers(edges[:-1], edges[1:])


def substring_distance(item: bytes, text: bytes, max_edits: int) -> int:
    """Return the minimum edit distance between the item and any substring of the text, capped at ``max_edits + 1``.

    A pigeonhole filter rejects most false positives: however the item is split into blocks, each edit affects at
    most one. The remaining candidates are verified with Myers' bit-vector algorithm (1999).
    """
    if item in text:
        return 0
    block_size = max(len(item) * 7 // (8 * max_edits + 8), 1)
    for offset in range(min(block_size, 3)):
        if (
            sum(
                item[i : i + block_size] not in text
                for i in range(offset, len(item), block_size)
            )
            > max_edits
        ):
            return max_edits + 1
    match_masks = [0] * 256
    for position, byte in enumerate(item):
        match_masks[byte] |= 1 << position
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << (len(item) - 1)
    vert_pos, vert_neg = full_mask, 0
    min_distance = min(max_edits + 1, len(item))
    distance = len(item)
    for byte in text:
        match_mask = match_masks[byte]
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | (full_mask & ~(diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance
