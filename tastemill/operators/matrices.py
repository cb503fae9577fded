"""Conversions between Arrow columns and NumPy matrices, for code that runs on executors."""

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return the column as one contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def values(column: ArrowColumn) -> np.ndarray:
    """Convert a numeric column without nulls to a NumPy array."""
    return to_contiguous_array(column).to_numpy(zero_copy_only=False)


def explode_list_column(column: ArrowColumn) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning each element's parent row index and the elements."""
    lists = to_contiguous_array(column)
    return (
        np.repeat(np.arange(len(lists)), values(lists.value_lengths().fill_null(0))),
        lists.flatten(),
    )


def to_matrix(column: ArrowColumn, width: int, dtype: type = np.float64) -> np.ndarray:
    """Convert a column of vectors, stored as lists or packed bytes of ``dtype``, to a matrix with one per row."""
    vectors = to_contiguous_array(column)
    if pa.types.is_nested(vectors.type):
        return (
            values(vectors.flatten())
            .astype(dtype, copy=False)
            .reshape(len(vectors), width)
        )
    packed = vectors.cast(pa.binary(width * np.dtype(dtype).itemsize))
    byte_offset = packed.offset * packed.type.byte_width
    return np.frombuffer(
        packed.buffers()[1] or b"", dtype, len(packed) * width, byte_offset
    ).reshape(len(packed), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to a list column."""
    num_rows, width = matrix.shape
    return to_ragged_lists(np.full(num_rows, width), pa.array(matrix.ravel()))


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Pack matrix rows into a binary column, which Spark shuffles much faster than lists of numbers."""
    num_rows, width = matrix.shape
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(
        pa.binary(width * matrix.itemsize), num_rows, [None, data]
    ).cast(pa.binary())


def to_ragged_lists(lengths: np.ndarray, elements: pa.Array) -> pa.Array:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), elements
    )


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    starts = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))
    return starts, np.diff(starts, append=len(keys))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def index_within_run(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of consecutive equal keys."""
    starts, lengths = find_runs(keys)
    return spans(np.zeros_like(starts), lengths)


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Zero rows are left unchanged."""
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / np.where(norms > 0, norms, 1.0)[:, None], norms


def lookup_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array, returning each target's index and a mask of the targets that were found."""
    if not len(sorted_values):
        return np.zeros(len(targets), np.int64), np.zeros(len(targets), bool)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers. Sorting with indices in the low bits is much faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def top_k_indices_per_group(
    group_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` scores, highest first, breaking ties by index.

    ``group_ids`` must be row numbers in ascending order. A fast float32 sort prunes the candidates before the exact
    sort. NaN ranks highest, as in Spark.
    """
    costs = np.where(np.isnan(scores), -np.inf, 0.0 - scores)
    bits = costs.clip(-1e38, 1e38).astype(np.float32).view(np.int32)
    coarse_keys = (group_ids.astype(np.int64) << 32) + np.where(
        bits < 0, bits ^ 0x7FFFFFFF, bits
    )
    starts, lengths = find_runs(group_ids)
    candidates = np.flatnonzero(
        coarse_keys
        <= np.repeat(np.sort(coarse_keys)[starts + np.minimum(lengths, k) - 1], lengths)
    )
    order = candidates[
        np.lexsort(
            (costs[candidates], ~np.isnan(scores[candidates]), group_ids[candidates])
        )
    ]
    return order[index_within_run(group_ids[order]) < k]
