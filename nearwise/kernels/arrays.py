"""Conversions between Arrow columns and NumPy arrays, and small helpers for grouped arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray
ArrowRows = pa.RecordBatch | pa.Table


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return the column as a single array, copying only if it has multiple chunks."""
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def to_numpy(column: ArrowColumn) -> np.ndarray:
    """Convert a flat Arrow column to a NumPy array."""
    return to_contiguous_array(column).to_numpy(zero_copy_only=False)


def to_matrix(column: ArrowColumn, dim: int) -> np.ndarray:
    """Convert a vector column to an ``(n, dim)`` matrix. Malformed vectors raise ``ValueError``."""
    vectors = to_contiguous_array(column)
    components = to_numpy(vectors.flatten())
    # Checking min and max detects NaN and infinity without allocating an index-sized mask.
    min_max = components.min(initial=0), components.max(initial=0)
    if (to_numpy(vectors.value_lengths()) != dim).any() or not np.isfinite(
        min_max
    ).all():
        raise ValueError(f"every vector must have exactly {dim} finite components")
    return components.reshape(len(vectors), dim)


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def rows_to_bytes(matrix: np.ndarray) -> pa.FixedSizeBinaryArray:
    """Convert a byte matrix to an Arrow column with one fixed-size binary value per row."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1]), len(matrix), [None, buffer]
    )


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode rows as zero-based codes in first-seen order. Bit-identical rows share a code."""
    row_bytes = rows_to_bytes(np.ascontiguousarray(matrix).view(np.uint8))
    return to_numpy(row_bytes.dictionary_encode().indices)


def iter_slices(start: int, stop: int, step: int) -> Iterator[slice]:
    """Yield consecutive non-empty slices of at most ``max(step, 1)`` elements."""
    step = max(step, 1)
    return (
        slice(offset, min(offset + step, stop)) for offset in range(start, stop, step)
    )


def sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse mask, skipping eight false entries at a time."""
    packed = np.packbits(mask, axis=None)
    byte_indices = np.flatnonzero(packed != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed[byte_indices]).view(bool))
    return (byte_indices[bit_indices >> 3] << 3) + (bit_indices & 7)


def rank_within_groups(keys: np.ndarray) -> np.ndarray:
    """Return zero-based row numbers within each key. Keys must be sorted non-negative integers."""
    counts = np.bincount(keys)
    return np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct non-negative integer key with its indices in ascending order."""
    # Downcast the keys: NumPy radix-sorts narrow integers, which is several times faster.
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    for indices in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        if len(indices):
            yield int(keys[indices[0]]), indices


def sum_by_key(keys: np.ndarray, values: np.ndarray, num_keys: int) -> np.ndarray:
    """Sum the rows of ``values`` for each key in ``range(num_keys)``."""
    return np.column_stack([np.bincount(keys, column, num_keys) for column in values.T])


def safe_divide(
    sums: np.ndarray, counts: np.ndarray, default: np.ndarray | float
) -> np.ndarray:
    """Return ``sums / counts``, using ``default`` where the count is 0."""
    return np.where(counts > 0, sums / np.where(counts > 0, counts, 1), default)
