"""NumPy and Arrow helpers for ragged arrays, stored as a flat array of values plus segment offsets."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split an array into runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 generator's constants."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of an Arrow list array. The array must not contain nulls."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return sizes_to_offsets(lists.value_lengths().to_numpy()), lists.flatten().to_numpy(
        zero_copy_only=False
    )


def to_string_array(
    offsets: np.ndarray, values: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow string or binary array from the bytes of each segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def unpack_string_array(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of an Arrow string or binary array. The array must not contain nulls."""
    strings = (
        strings.combine_chunks() if isinstance(strings, pa.ChunkedArray) else strings
    )
    if not len(strings):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
