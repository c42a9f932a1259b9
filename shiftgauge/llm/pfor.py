"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 256.

Each block can be decoded independently. All numbers are little-endian:

    uint32  base, the block's minimum, which is subtracted from every value to give its delta
    uint8   width, the bit width of the delta at the chosen percentile
    uint8   number of exceptions, the deltas that need more than ``width`` bits
    uint8   bytes of high bits per exception
    bytes   the low ``width`` bits of all 256 deltas
    bytes   per exception: its index in the block (uint8), then its remaining high bits
"""

from __future__ import annotations

import numpy as np

from shiftgauge.llm.arrays import lengths_to_offsets, ranges

BLOCK_SIZE = 256

_HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_WORD_BITS = 64


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Pack each block's low bits into a byte row. Every 64 values fill exactly ``width`` words."""
    lanes = blocks.reshape(-1, _WORD_BITS).T.astype(np.uint64, order="C") & (
        2**width - 1
    )
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, _WORD_BITS)
        words[word] |= values << shift
        if shift + width > _WORD_BITS:
            words[word + 1] |= values >> (_WORD_BITS - shift)
    return words.T.copy().view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.view("<u8").reshape(-1, width).T.copy()
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for lane in range(_WORD_BITS):
        word, shift = divmod(lane * width, _WORD_BITS)
        values = words[word] >> shift
        if shift + width > _WORD_BITS:
            values |= words[word + 1] << (_WORD_BITS - shift)
        lanes[lane] = values & (2**width - 1)
    return lanes.T.reshape(len(packed), BLOCK_SIZE)


class _BlockLayout:
    """Byte offsets of encoded blocks and their sections, computed from the block headers."""

    def __init__(self, headers: np.ndarray) -> None:
        self.widths = headers["width"].astype(np.int64)
        counts = headers["exceptions"].astype(np.int64)
        entry_bytes = 1 + headers["high_bytes"].astype(np.int64)
        fixed_bytes = _HEADER.itemsize + self.widths * BLOCK_SIZE // 8
        self.bounds = lengths_to_offsets(fixed_bytes + counts * entry_bytes)
        self.exception_blocks = np.repeat(np.arange(len(headers)), counts)
        self.exception_bytes = entry_bytes[self.exception_blocks]
        section_starts = (self.bounds[:-1] + fixed_bytes)[self.exception_blocks]
        self.exception_starts = (
            section_starts + ranges(0, counts) * self.exception_bytes
        )

    def by_width(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return (width, block indices, packed data offsets) for each nonzero bit width in use."""
        widths = np.unique(self.widths[self.widths > 0]).tolist()
        groups = [(width, np.flatnonzero(self.widths == width)) for width in widths]
        return [
            (width, rows, self.bounds[rows] + _HEADER.itemsize)
            for width, rows in groups
        ]


def _sliding_windows(buffer: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row ``i`` is ``buffer[i:i + length]``."""
    writeable = buffer.flags.writeable
    return np.lib.stride_tricks.sliding_window_view(buffer, length, writeable=writeable)


def encode(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array, returning the bytes and the block boundary offsets.

    The final block is padded by repeating the last value.
    """
    blocks = np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    headers = np.empty(len(blocks), _HEADER)
    headers["base"] = blocks.min(axis=1)
    deltas = blocks - headers["base"][:, None]
    rank = max(int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1, 0)
    headers["width"] = _bit_length(np.partition(deltas, rank, axis=1)[:, rank])
    high_bits = deltas >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    layout = _BlockLayout(headers)
    buffer = np.empty(layout.bounds[-1], np.uint8)
    header_bytes = headers.view(np.uint8).reshape(len(blocks), -1)
    _sliding_windows(buffer, _HEADER.itemsize)[layout.bounds[:-1]] = header_bytes
    for width, rows, starts in layout.by_width():
        _sliding_windows(buffer, width * BLOCK_SIZE // 8)[starts] = _pack_bits(
            deltas[rows], width
        )
    exception_indices = np.flatnonzero(high_bits)
    exceptions = high_bits.ravel()[exception_indices]
    buffer[layout.exception_starts] = exception_indices % BLOCK_SIZE
    for byte in range(1, 5):
        has_byte = layout.exception_bytes > byte
        buffer[layout.exception_starts[has_byte] + byte] = (
            exceptions[has_byte] >> 8 * (byte - 1) & 0xFF
        )
    return buffer, layout.bounds


def decode(buffer: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks that make up ``buffer`` and begin at ``block_starts``."""
    headers = (
        _sliding_windows(buffer, _HEADER.itemsize)[block_starts].view(_HEADER).ravel()
    )
    layout = _BlockLayout(headers)
    blocks = np.zeros((len(headers), BLOCK_SIZE), "<u4")
    for width, rows, starts in layout.by_width():
        blocks[rows] = _unpack_bits(
            _sliding_windows(buffer, width * BLOCK_SIZE // 8)[starts], width
        )
    exceptions = np.zeros(len(layout.exception_starts), np.uint32)
    for byte in range(1, 5):
        has_byte = layout.exception_bytes > byte
        byte_values = buffer[layout.exception_starts[has_byte] + byte].astype(np.uint32)
        exceptions[has_byte] |= byte_values << 8 * (byte - 1)
    patch_indices = layout.exception_blocks, buffer[layout.exception_starts]
    blocks[patch_indices] |= exceptions << headers["width"][layout.exception_blocks]
    return (blocks + headers["base"][:, None]).ravel()
