"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SHAPE = struct.Struct("<BQ")


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose rows hold the values between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a binary column. Inverse of ``to_binary_array``."""
    if not len(column):
        return np.empty(0, dtype), lengths_to_offsets([])
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.cast(pa.large_binary()).buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer, np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def one_list(values: np.ndarray | pa.Array | list) -> pa.Array:
    """Wrap the values in a single-row Arrow list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def compress(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd, split into byte planes for a better ratio."""
    byte_width = max(int(values.max(initial=0)).bit_length() + 7, 8) // 8
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    return _SHAPE.pack(*planes.shape) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def decompress(compressed: pa.Scalar) -> np.ndarray:
    """Decode the integers from an Arrow scalar holding the output of ``compress``."""
    buffer = compressed.as_buffer()
    byte_width, count = _SHAPE.unpack_from(buffer)
    planes = pa.decompress(buffer[_SHAPE.size :], byte_width * count, "zstd")
    values = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(byte_width, count)
    ):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()
