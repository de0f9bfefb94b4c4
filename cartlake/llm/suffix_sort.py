"""Minimizer-based suffix selection and suffix sorting within a single task."""

import numpy as np

from cartlake.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    sliding_uint64_view,
    mix64,
    concat_ranges,
    is_run_start,
)


def find_window_minimizers(
    content: np.ndarray, width: int, minimizer_len: int
) -> np.ndarray:
    """Return the start of each ``width``-byte window's minimizer: its ``minimizer_len`` bytes with the smallest hash.

    Ties go to the leftmost, so equal windows have their anchor at the same offset. ``minimizer_len`` must be 8 to 16.
    """
    uint64_view = sliding_uint64_view(content)
    count = len(content) - minimizer_len + 1
    min_hashes = mix64(
        uint64_view[:count] * GOLDEN_RATIO + uint64_view[minimizer_len - 8 :]
    )
    min_hashes <<= np.uint64(32)
    min_hashes |= np.arange(count, dtype=np.uint64)
    covered = 1
    num_candidates = width - minimizer_len + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes.astype(np.uint32)


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997), using 8-byte characters.

    Each segment is partitioned three ways around a random pivot's character, and the equal partition advances to
    the next character. All active segments are processed in one vectorized step.
    """
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, : strings.shape[1]] = strings
    characters = padded.view(">u8").astype(np.uint64)
    length = characters.shape[1]
    characters = characters.ravel()
    order = np.arange(len(strings))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(strings)])
    depths = np.array([0])
    while (is_active := (sizes > 1) & (depths < length)).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        row_idx = order[concat_ranges(starts, sizes)]
        current = characters[row_idx * length + np.repeat(depths, sizes)]
        segment_offsets = sizes_to_offsets(sizes)[:-1]
        pivots = np.repeat(current[segment_offsets + rng.integers(sizes)], sizes)
        parts = []
        for in_part, depth_increment in (
            (current < pivots, 0),
            (current == pivots, 1),
            (current > pivots, 0),
        ):
            part_sizes = np.add.reduceat(in_part, segment_offsets, dtype=np.int64)
            order[concat_ranges(starts, part_sizes)] = row_idx[np.flatnonzero(in_part)]
            parts.append((starts, part_sizes, depths + depth_increment))
            starts = starts + part_sizes
        starts, sizes, depths = (
            np.concatenate(column) for column in zip(*parts, strict=True)
        )
    return order


def sort_with_common_prefixes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the rows, and each sorted row's longest common prefix (LCP) length with the previous."""
    order = multikey_quicksort(strings)
    sorted_strings = strings[order]
    differs = np.ones((len(order), strings.shape[1] + 1), bool)
    np.not_equal(sorted_strings[1:], sorted_strings[:-1], out=differs[1:, :-1])
    return order, differs.argmax(axis=1)


def is_repeat_occurrence(group_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose position is after the earliest one in their group."""
    order = np.argsort(group_ids)
    starts = np.flatnonzero(is_run_start(group_ids[order]))
    earliest = np.empty_like(positions)
    earliest[order] = np.repeat(
        np.minimum.reduceat(positions[order], starts),
        np.diff(starts, append=len(order)),
    )
    return positions > earliest
