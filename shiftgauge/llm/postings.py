"""Phrase and proximity search in the posting lists of one index segment."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shiftgauge.llm.arrays import lengths_to_offsets, ranges, slices
from shiftgauge.llm.words import ALPHANUMERIC, TokenizedTexts

# Padding term id for items shorter than the window size.
_NO_TERM = -1
# Sentinel position past the end of any segment.
_NO_POSITION = 2**31
# Number of candidate matches held in memory at a time.
CHUNK_SIZE = 2**19


@dataclass(frozen=True)
class Phrases:
    """Distinct word windows (n-grams) from test items, stored as rows of indices into ``terms``.

    Window ``i`` occurs in the items ``items[item_bounds[i]:item_bounds[i + 1]]``.
    """

    terms: pa.Array
    windows: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], size: int) -> Phrases:
        """Extract all ``size``-word windows; a shorter text with any words gives one padded window."""
        words = TokenizedTexts.split(texts, ALPHANUMERIC)
        encoded = words.terms().dictionary_encode()
        term_ids = np.append(encoded.indices.to_numpy(), np.int32(_NO_TERM))
        window_counts = np.maximum(words.counts - size + 1, words.counts > 0)
        item_ids = np.repeat(np.arange(len(texts)), window_counts)
        positions = ranges(words.bounds[:-1], window_counts)[:, None] + np.arange(size)
        positions[positions >= words.bounds[item_ids + 1, None]] = len(term_ids) - 1
        windows, window_ids = np.unique(
            term_ids[positions], axis=0, return_inverse=True
        )
        window_ids, item_ids = np.unique([window_ids.ravel(), item_ids], axis=1)
        return cls(
            encoded.dictionary,
            windows,
            item_ids,
            lengths_to_offsets(np.bincount(window_ids)),
        )

    def lengths(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the word count of each given window, excluding padding."""
        return (self.windows[window_ids] != _NO_TERM).sum(axis=1)


class PostingLists:
    """Positional posting lists, stored as one sorted array of (term id, position) keys."""

    def __init__(
        self, terms: np.ndarray, positions: np.ndarray, offsets: np.ndarray, size: int
    ):
        """``terms`` must be sorted and below ``size``; ``offsets`` split ``positions`` by term."""
        self.counts = np.zeros(size, np.int64)
        self.counts[terms] = np.diff(offsets)
        self.firsts = lengths_to_offsets(self.counts)
        self.positions = positions
        keys = np.repeat(terms.astype(np.int64) << 32, np.diff(offsets)) + positions
        self.keys = np.append(keys, size << 32)

    def _seek(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its position, or ``_NO_POSITION``."""
        base_keys = terms.astype(np.int64) << 32
        next_keys = self.keys[
            self.keys.searchsorted(base_keys + np.maximum(positions, 0))
        ]
        return np.minimum(next_keys - base_keys, _NO_POSITION)

    def search(self, phrases: Phrases, slop: int) -> Iterator[np.ndarray]:
        """Yield the window ids, starts and ends of all matches, as three-row arrays.

        A window matches where its words occur in order with at most ``slop`` intervening words.
        """
        term_freqs = np.where(
            phrases.windows == _NO_TERM, _NO_POSITION, self.counts[phrases.windows]
        )
        candidates = np.flatnonzero(term_freqs.min(axis=1))
        for chunk in slices(term_freqs[candidates].min(axis=1), CHUNK_SIZE):
            window_ids = candidates[chunk]
            windows = phrases.windows[window_ids]
            rows, starts = self._intersect(
                windows, term_freqs[window_ids].argsort(axis=1), slop
            )
            rows, starts, ends = self._align(windows, rows, starts, slop)
            yield np.unique([window_ids[rows], starts, ends], axis=1)

    def _intersect(
        self, windows: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple:
        """Intersect posting lists, rarest term first, shifting each by its offset in the window."""
        anchors = windows[np.arange(len(windows)), rarest_first[:, 0]]
        counts = self.counts[anchors]
        rows = np.repeat(np.arange(len(windows)), counts)
        starts = (
            self.positions[ranges(self.firsts[anchors], counts)] - rarest_first[rows, 0]
        )
        for offsets in rarest_first.T[1:]:
            terms = windows[rows, offsets[rows]]
            expected = starts + offsets[rows]
            in_range = (terms == _NO_TERM) | (
                self._seek(terms, expected - slop) <= expected + slop
            )
            rows, starts = rows[in_range], starts[in_range]
        return rows, starts

    def _align(
        self, windows: np.ndarray, rows: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple:
        """Verify the remaining candidates by matching terms in order from each possible start."""
        rows = np.repeat(rows, slop + 1)
        starts = self._seek(
            windows[rows, 0], (starts[:, None] - np.arange(slop + 1)).ravel()
        )
        ends, lengths = starts + 1, 1
        for column in windows.T[1:]:
            terms = column[rows]
            ends = np.where(terms == _NO_TERM, ends, self._seek(terms, ends) + 1)
            lengths += terms != _NO_TERM
        is_match = (ends <= _NO_POSITION) & (ends - starts <= lengths + slop)
        return rows[is_match], starts[is_match], ends[is_match]
