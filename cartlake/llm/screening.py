"""Vectorized pruning of false-positive candidates within a task. Matches within the edit limit are never rejected.

Each item is split into blocks. A match of the item contains a match of every block, so the sum of the blocks' edit
distances to a text region is a lower bound on the item's. A block fits in a machine word, so Myers' bit-vector
algorithm (1999) can run on many regions at once. Nearly all false positives exceed the limit within two blocks.
"""

from collections.abc import Sequence

import numpy as np

_BLOCK_BYTES = 64
# With fewer or longer regions, computing edit distances one at a time is faster.
_MIN_REGIONS = 96
_MAX_REGION_BYTES = 2048


def may_contain(
    items: Sequence[bytes],
    max_edits: np.ndarray,
    content: np.ndarray,
    regions: np.ndarray,
) -> np.ndarray:
    """Return a mask of the regions, rows of (item index, start, end), that may match their item within ``max_edits``."""
    item_idx, starts, ends = regions.T
    region_sizes = ends - starts
    item_lengths = np.array([len(item) for item in items])
    edit_budget = max_edits[item_idx]
    candidates = np.flatnonzero(region_sizes <= _MAX_REGION_BYTES)
    candidates = candidates[np.argsort(region_sizes[candidates])]
    for offset in range(0, item_lengths.max(), _BLOCK_BYTES):
        candidates = candidates[
            (edit_budget[candidates] >= 0)
            & (item_lengths[item_idx[candidates]] > offset)
        ]
        if len(candidates) < _MIN_REGIONS:
            break
        active_items, block_idx = np.unique(item_idx[candidates], return_inverse=True)
        blocks = [items[i][offset : offset + _BLOCK_BYTES] for i in active_items]
        edit_budget[candidates] -= _block_distances(
            blocks, block_idx, content, starts[candidates], region_sizes[candidates]
        )
    return edit_budget >= 0


def _block_distances(
    blocks: Sequence[bytes],
    block_idx: np.ndarray,
    content: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Return the minimum edit distance between each region's block and any substring of that region.

    ``block_idx`` maps regions to blocks. ``sizes`` must be sorted in ascending order.
    """
    padded = np.frombuffer(
        b"".join(block.ljust(_BLOCK_BYTES) for block in blocks), np.uint8
    )
    match_masks = np.zeros((len(blocks), 256), np.uint64)
    for bit in range(_BLOCK_BYTES):
        match_masks[np.arange(len(blocks)), padded[bit::_BLOCK_BYTES]] |= np.uint64(
            1 << bit
        )
    min_distances = np.array([len(block) for block in blocks], np.uint64)[block_idx]
    active_min = min_distances
    distance = min_distances.copy()
    last_bit = min_distances - 1
    mask_offsets = block_idx * 256
    v_pos = ~np.zeros_like(min_distances)
    v_neg = np.zeros_like(min_distances)
    for step, n_finished in enumerate(np.bincount(sizes)[:-1].tolist()):
        if n_finished:
            state = active_min, distance, last_bit, mask_offsets, starts, v_pos, v_neg
            active_min, distance, last_bit, mask_offsets, starts, v_pos, v_neg = (
                values[n_finished:] for values in state
            )
        eq_mask = match_masks.take(mask_offsets + content[step:].take(starts))
        diag_zero = (((eq_mask & v_pos) + v_pos) ^ v_pos) | eq_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        np.minimum(active_min, distance, out=active_min)
        h_pos <<= 1
        v_pos = h_neg << 1 | ~(diag_zero | h_pos)
        v_neg = h_pos & diag_zero
    return min_distances.astype(np.int64)
