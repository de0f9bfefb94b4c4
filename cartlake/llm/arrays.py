"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each input bit affects all output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def to_numpy(table: pa.Table | pa.RecordBatch, column_name: str) -> np.ndarray:
    """Convert an Arrow column to a NumPy array. The column must not contain nulls."""
    return table[column_name].to_numpy(zero_copy_only=False)


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment's raw bytes into a binary value, which Spark transfers much faster than rows or arrays."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def pack_by_key(
    keys: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the distinct keys and each column packed into one binary value per key, preserving input order."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    group_starts = np.flatnonzero(is_run_start(keys[order]))
    bounds = np.append(group_starts, len(keys))
    packed = {
        name: split_bytes(values[order], bounds) for name, values in columns.items()
    }
    return keys[order[group_starts]].astype(np.int64), packed


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of values and the number of values per row."""
    data, bounds = flatten_to_bytes(packed)
    return data.view(dtype), np.diff(bounds) // np.dtype(dtype).itemsize


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian uint64 stored in bytes ``[i, i + 8)``."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


def chunk_batch(
    batch: pa.RecordBatch, text_column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks of about ``chunk_bytes`` of text. Longer texts are not split."""
    bounds = flatten_to_bytes(batch[text_column])[1]
    split_points = [
        *np.flatnonzero(is_run_start(bounds[:-1] // chunk_bytes)),
        len(batch),
    ]
    for start, end in zip(split_points, split_points[1:], strict=False):
        yield batch.slice(start, end - start)
