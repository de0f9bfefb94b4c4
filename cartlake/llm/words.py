"""Vectorized 64-bit hashing of words and word shingles over batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    sliding_uint64_view,
    flatten_to_bytes,
    mix64,
    concat_ranges,
    is_run_start,
)


def is_white_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))


def hash_words(
    content: np.ndarray, bounds: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each maximal run of ``in_word`` bytes within a text. Return the hashes and each text's word count."""
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    uint64_view = sliding_uint64_view(np.append(content, np.zeros(8, np.uint8)))

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        excess_bits = (np.maximum(8 - bytes_left, 0) * 8).astype(np.uint64)
        return mix64(
            mix64(uint64_view[positions] << excess_bits)
            + bytes_left.astype(np.uint64) * GOLDEN_RATIO
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        extra_chunks = (lengths[long_words] - 1) // 8
        offsets = concat_ranges(np.ones_like(extra_chunks), extra_chunks) * 8
        word_idx = np.repeat(long_words, extra_chunks)
        chunk_hashes = hash_chunks(
            starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(extra_chunks)[:-1]
        )
    return hashes, np.diff(np.searchsorted(starts, bounds))


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingle hashes in ascending order, and the size of each set.

    Texts are ASCII-lowercased. A text with fewer than ``width`` words gets a single shingle, or none if it has no words.
    """
    content, bounds = flatten_to_bytes(pc.ascii_lower(texts))
    words, word_counts = hash_words(content, bounds, ~is_white_space(content))
    # Zero padding between texts completes the shingle of a short text.
    text_offsets = sizes_to_offsets(word_counts + width - 1)
    padded = np.zeros(text_offsets[-1] + width, np.uint64)
    padded[concat_ranges(text_offsets[:-1], word_counts)] = words
    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += padded[shift : shift - width]
    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = mix64(rolling_hashes[concat_ranges(text_offsets[:-1], counts)])
    set_bounds = sizes_to_offsets(counts)
    for start, end in zip(set_bounds.tolist(), set_bounds[1:].tolist(), strict=False):
        shingles[start:end].sort()
    is_first = is_run_start(shingles)
    is_first[set_bounds[:-1][counts > 0]] = True
    unique_idx = np.flatnonzero(is_first)
    return shingles[unique_idx], np.diff(np.searchsorted(unique_idx, set_bounds))
