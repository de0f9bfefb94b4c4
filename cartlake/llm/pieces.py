"""A pigeonhole filter for approximate string matching within a single task, with no false negatives.

Each pattern is split into non-overlapping q-grams. An edit changes at most one q-gram and shifts later ones by at most
one byte. A match with k edits therefore contains all but at most k of the q-grams, and the pattern start positions they
imply lie within k bytes of each other.
"""

from collections.abc import Sequence

import numpy as np

from cartlake.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    sliding_uint64_view,
    concat_ranges,
)

_HASH_SLOT_BITS = 19
_CHUNK_BYTES = 2**16
_HIT_BATCH_SIZE = 2**20
# Longer q-grams produce fewer random hits, but fewer of them are guaranteed to survive the edits.
_DAMAGED_SHARE = 0.76


class PieceFilter:
    """A q-gram index for finding candidate matches with up to ``rate`` edits per pattern byte (``rate`` < 1)."""

    def __init__(self, patterns: Sequence[bytes], rate: float):
        lengths = np.array([len(pattern) for pattern in patterns])
        self._allowed = (lengths * rate).astype(np.int64)
        valid_widths = (
            width
            for width in range(8, 1, -1)
            if (self._allowed < lengths // width).all()
        )
        self._width = next(
            (width for width in valid_widths if width * rate <= _DAMAGED_SHARE), 1
        )
        num_qgrams = lengths // self._width
        self._needed, self._longest_copy = num_qgrams - self._allowed, int(
            (lengths + self._allowed).max()
        )

        pattern_ids = np.repeat(np.arange(len(patterns)), num_qgrams)
        offsets = concat_ranges(np.zeros_like(num_qgrams), num_qgrams) * self._width
        slots = self._slots(np.frombuffer(b"".join(patterns), np.uint8))[
            sizes_to_offsets(lengths)[pattern_ids] + offsets
        ]
        # Adding a hit's position gives the pattern id in the high 32 bits and its implied end position in the low 32.
        self._entries = (pattern_ids << 32 | (lengths[pattern_ids] - offsets))[
            np.argsort(slots)
        ]
        self._slot_bounds = sizes_to_offsets(
            np.bincount(slots, minlength=2**_HASH_SLOT_BITS)
        ).astype(np.int32)
        self._is_used = np.diff(self._slot_bounds) > 0

    def _slots(self, content: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram starting at each byte."""
        qgrams = sliding_uint64_view(
            np.append(content, np.zeros(7, np.uint8))
        ) << np.uint64(64 - 8 * self._width)
        qgrams *= GOLDEN_RATIO
        return (qgrams >> np.uint64(64 - _HASH_SLOT_BITS)).view(np.int64)

    def _agreeing(self, hits: np.ndarray) -> np.ndarray:
        """Return the indices of hits that start a run of enough same-pattern hits, aligned within the edit limit."""
        sorted_hits = np.sort(hits)
        lookahead = min(self._needed.min() - 1, len(sorted_hits))
        run_starts = np.flatnonzero(
            sorted_hits[lookahead:] - sorted_hits[: len(sorted_hits) - lookahead]
            <= self._allowed.max()
        )
        pattern_ids = sorted_hits[run_starts] >> 32
        run_ends = run_starts + self._needed[pattern_ids] - 1
        is_aligned = (run_ends < len(sorted_hits)) & (
            sorted_hits.take(run_ends, mode="clip") - sorted_hits[run_starts]
            <= self._allowed[pattern_ids]
        )
        has_aligned_run = (
            np.bincount(pattern_ids[is_aligned], minlength=len(self._needed)) > 0
        )
        candidate_idx = np.flatnonzero(has_aligned_run.take(hits >> 32))
        aligned_hits = sorted_hits[run_starts[is_aligned]]
        candidates = hits[candidate_idx]
        return candidate_idx[
            aligned_hits.take(np.searchsorted(aligned_hits, candidates), mode="clip")
            == candidates
        ]

    def collisions(self, content: np.ndarray) -> np.ndarray:
        """Return candidate matches as a two-row array of text positions and pattern ids.

        Every true match contains at least one position reported for its pattern. The text is scanned in chunks that
        overlap by the maximum match length, and chunks with too many hits are split in half.
        """
        candidates = [np.zeros((2, 0), np.int64)]
        chunks = [
            (offset, _CHUNK_BYTES) for offset in range(0, len(content), _CHUNK_BYTES)
        ]
        while chunks:
            offset, size = chunks.pop()
            slots = self._slots(content[offset : offset + size + self._longest_copy])
            positions = np.flatnonzero(self._is_used.take(slots))
            starts = self._slot_bounds.take(slots[positions])
            counts = self._slot_bounds.take(slots[positions] + 1) - starts
            if counts.sum() > _HIT_BATCH_SIZE and size > self._longest_copy:
                chunks += [(offset, size // 2), (offset + size // 2, size // 2)]
                continue
            positions = np.repeat(positions, counts)
            hits = self._entries.take(concat_ranges(starts, counts)) + positions
            aligned_idx = self._agreeing(hits)
            candidates.append(
                np.divmod(
                    np.unique(
                        (positions[aligned_idx] + offset) << 32
                        | hits[aligned_idx] >> 32
                    ),
                    2**32,
                )
            )
        return np.hstack(candidates)
