"""Ragged arrays stored as a flat NumPy array plus offsets. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0. Unsigned 64-bit sums wrap on overflow."""
    sums = np.cumsum(lengths)
    return np.concatenate([np.zeros(1, sums.dtype), sums])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with ``ufunc``, such as ``np.add`` or ``np.maximum``. Empty lists reduce to 0."""
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[nonempty_indices])
    results = np.zeros((len(offsets) - 1, *values.shape[1:]), reduced.dtype)
    results[nonempty_indices] = reduced
    return results


def distinct_items(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate each list and return the distinct values, counts and new offsets. Values must be below 2**32."""
    keys, counts = np.unique(parent_indices(offsets) << 32 | values, return_counts=True)
    return (
        keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(keys, np.arange(len(offsets)) << 32),
    )


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes and offsets of ``strings``, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and offsets of ``strings``, which must not contain nulls."""
    points = np.frombuffer(
        utf8_bytes(strings)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return points, lengths_to_offsets(pc.utf8_length(strings).to_numpy())


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of ``utf8_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
