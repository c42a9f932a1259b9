"""Word shingle sets, stored as sorted arrays of 64-bit hashes, and their bitmap signatures."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import xxhash

from shiftgauge.llm.arrays import run_starts
from shiftgauge.llm.words import LOWER_CASE, TokenizedTexts, hash_windows

_BITMAP_BITS = 2**6, 2**17


def shingle_sets(texts: Sequence[bytes], size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``size`` words yields a single shingle, or none if it has no words.
    """
    words = TokenizedTexts.split(texts, LOWER_CASE)
    hashes = words.hashes()
    window_hashes = hash_windows(hashes, size).view(np.int64)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= size:
            sorted_hashes = np.sort(window_hashes[start : end - size + 1])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
        else:
            shingles = (
                [xxhash.xxh3_64_intdigest(hashes[start:end])] if end > start else []
            )
            sets.append(np.array(shingles, np.uint64).view(np.int64))
    return sets


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature in which each shingle toggles one bit.

    The width is two to four bits per shingle, clamped to ``_BITMAP_BITS``. Shared shingles toggle
    the same bits in both signatures, so each differing bit implies a shingle found in only one set.
    """
    min_width, max_width = _BITMAP_BITS
    width = min(max(2 << len(shingles).bit_length(), min_width), max_width)
    toggle_counts = np.bincount(shingles & (width - 1), minlength=width)
    return np.packbits(toggle_counts.astype(np.uint8) & 1).tobytes()


def fold(bitmaps: Sequence[bytes]) -> np.ndarray:
    """XOR-fold signatures to the narrowest width and return them as rows of 64-bit words."""
    width = min(map(len, bitmaps))
    segments = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, width // 8)
    if len(segments) == len(bitmaps):
        return segments
    counts = np.array([len(signature) // width for signature in bitmaps])
    return np.bitwise_xor.reduceat(segments, counts.cumsum() - counts)


def overlap_bounds(
    sizes: np.ndarray, bitmaps: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the intersection sizes of all ``rows`` x ``columns`` set pairs."""
    others = bitmaps[columns]
    step = max(2**17 // others.size, 1)
    hamming_distances = [
        np.bitwise_count(bitmaps[rows[i : i + step], None] ^ others).sum(
            axis=2, dtype=np.int32
        )
        for i in range(0, len(rows), step)
    ]
    bitmap_bounds = (
        sizes[rows, None] + sizes[columns] - np.concatenate(hamming_distances)
    ) // 2
    return np.minimum(bitmap_bounds, np.minimum(sizes[rows, None], sizes[columns]))


def overlap(one: np.ndarray, other: np.ndarray) -> int:
    """Return the exact intersection size of two sorted, non-empty sets."""
    return int(
        np.count_nonzero(other.take(other.searchsorted(one), mode="clip") == one)
    )
