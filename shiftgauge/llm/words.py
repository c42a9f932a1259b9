"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shiftgauge.llm.arrays import to_binary_array, lengths_to_offsets, ranges

_SPACE = ord(" ")
_ALL_BYTES = bytes(range(256))
_WHITE_SPACE = b" \t\n\v\f\r"
_ASCII_OTHER_THAN_ALPHANUMERIC = bytes(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def _make_separator_table(separators: bytes) -> bytes:
    return bytes(_SPACE if byte in separators else byte for byte in _ALL_BYTES)


# Byte translation tables that map word separators to spaces. Lowercasing only applies to A-Z.
VERBATIM = _make_separator_table(_WHITE_SPACE)
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = _make_separator_table(_ASCII_OTHER_THAN_ALPHANUMERIC).lower()

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each pair of unsigned 64-bit integers."""
    mixed = first * _GOLDEN_RATIO_64 + second
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` hashes, in about log2(size) passes."""
    if size == 1:
        return hashes
    half_size = size // 2
    half_hashes = hash_windows(hashes, half_size)
    combined = combine_hashes(half_hashes[:-half_size], half_hashes[half_size:])
    return combine_hashes(combined[:-1], hashes[size - 1 :]) if size % 2 else combined


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words stored as byte ranges of ``content``.

    The words of text ``i`` have indices from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
        """Tokenize ``texts`` using one of this module's translation tables."""
        # Pad the buffer so an 8-byte read from the start of any word stays in bounds.
        joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        content = np.frombuffer(joined, np.uint8)
        in_word = content != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(content, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def terms(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.content[self.content != _SPACE],
            lengths_to_offsets(self.ends - self.starts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, computed by summing the hashes of its 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            return combine_hashes(
                remaining.view(np.uint64),
                uint64_view[starts] & _PREFIX_MASKS[np.minimum(remaining, 8)],
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_indices = np.flatnonzero(self.ends - self.starts > 8)
        extra_chunk_counts = (
            self.ends[long_indices] - self.starts[long_indices] - 1
        ) // 8
        starts = np.repeat(self.starts[long_indices], extra_chunk_counts) + 8 * ranges(
            1, extra_chunk_counts
        )
        extra_hashes = hash_chunks(
            starts, np.repeat(self.ends[long_indices], extra_chunk_counts)
        )
        hashes[long_indices] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word n-gram within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), ranges(
            self.bounds[:-1], counts
        )
