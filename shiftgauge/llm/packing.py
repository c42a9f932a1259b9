"""Harmonic bin packing of tokenized documents into training sequences.

A piece of length ``n`` belongs to size class ``k = capacity // n``, that is, its length lies in
``(capacity / (k + 1), capacity / k]``. A sequence of class ``k`` is closed when it contains exactly
``k`` pieces. Each task therefore packs independently with one open sequence per class, and tokens
are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, count, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shiftgauge.errors import validate_non_negative, validate_integer
from shiftgauge.llm.documents import DOC_ID, TEXT_BYTES
from shiftgauge.llm.tasks import (
    Batches,
    Columns,
    task_id_offset,
    map_batches,
    text_chunks,
)
from shiftgauge.llm.tokens import ID_TYPE, Encoder

_SEQUENCES_SCHEMA = """
    sequence_id bigint, n_tokens bigint, ids binary,
    pieces array<struct<
        doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def piece_lengths(doc_length: int, capacity: int, max_padding: float) -> list[int]:
    """Return the piece lengths for a document: full sequences first, then the split remainder.

    If the remainder would leave more than ``max_padding`` of its slot empty, split off a piece that
    exactly fills a slot of the next size class, and repeat with what is left.
    """
    full_sequences, remainder = divmod(doc_length, capacity)
    lengths = [capacity] * full_sequences
    while remainder:
        slots = capacity // remainder
        within_padding_limit = capacity - slots * remainder <= max_padding * capacity
        lengths.append(remainder if within_padding_limit else capacity // (slots + 1))
        remainder -= lengths[-1]
    return lengths


class _Packer:
    """Per-task bin packer that tracks one open sequence per size class."""

    def __init__(self, capacity: int, max_padding: float) -> None:
        self.capacity = capacity
        self.max_padding = max_padding
        self.open: dict[int, list[_Piece]] = defaultdict(list)

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> Iterator[list[_Piece]]:
        """Add a document and yield any sequences that it completes."""
        start = 0
        for length in piece_lengths(len(token_ids), self.capacity, self.max_padding):
            slots = self.capacity // length
            token_bytes = token_ids[start : start + length].tobytes()
            self.open[slots].append(
                _Piece(doc_id, start, length, len(token_ids), token_bytes)
            )
            if len(self.open[slots]) == slots:
                yield self.open.pop(slots)
            start += length

    def finish(self) -> list[list[_Piece]]:
        """Repack the pieces of all open sequences using first-fit decreasing."""
        sequences: list[list[_Piece]] = []
        free_space: list[int] = []
        pending = (piece for pieces in self.open.values() for piece in pieces)
        for piece in sorted(pending, key=lambda piece: -piece.length):
            index = next(
                (i for i, free in enumerate(free_space) if free >= piece.length),
                len(free_space),
            )
            if index == len(free_space):
                sequences.append([])
                free_space.append(self.capacity)
            sequences[index].append(piece)
            free_space[index] -= piece.length
        return sequences


def _columns(
    sequences: Iterable[list[_Piece]],
    id_counter: Iterator[int],
    capacity: int,
    pad_token: bytes,
) -> Columns:
    sequence_ids = []
    lengths = []
    token_bytes = []
    piece_metadata = []
    for pieces in sequences:
        *offsets, length = accumulate((piece.length for piece in pieces), initial=0)
        padding = b"" if length.bit_count() == 1 else pad_token * (capacity - length)
        sequence_ids.append(next(id_counter))
        lengths.append(length)
        token_bytes.append(b"".join([*(piece.ids for piece in pieces), padding]))
        piece_metadata.append(
            [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)]
        )
    return sequence_ids, lengths, token_bytes, piece_metadata


def pack(
    docs: DataFrame, encoder: Encoder, capacity: int = 1024, max_padding: float = 0.02
) -> DataFrame:
    """Tokenize documents and pack every token into exactly one sequence of at most ``capacity``.

    Returns one row per sequence: ``sequence_id`` (unique, not consecutive), ``n_tokens``, ``ids``
    and ``pieces``, which maps each ``offset`` to its source document and token range. ``ids`` is
    padded to ``capacity`` with the end token, unless its length is already a power of two. A larger
    ``max_padding`` splits fewer documents; at 1, only those longer than ``capacity`` are split.

    Null or empty text is packed as a single end token. Duplicate rows are each packed, and a null
    ``doc_id`` is preserved. Rows are sorted within each partition first, so a task retried after
    executor loss produces the same sequences.
    """
    validate_integer("capacity", capacity, 1)
    validate_non_negative("max_padding", max_padding)
    pad_token = np.array(encoder.end_id, ID_TYPE).tobytes()

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        packer = _Packer(capacity, max_padding)
        id_counter = count(task_id_offset())
        for chunk, texts in text_chunks(batches, 2 * 2**20):
            token_ids, offsets = encoder.encode(texts)
            completed = (
                sequence
                for doc_id, (start, end) in zip(
                    chunk["doc_id"].to_pylist(), pairwise(offsets)
                )
                for sequence in packer.add(doc_id, token_ids[start:end])
            )
            yield _columns(completed, id_counter, capacity, pad_token)
        yield _columns(packer.finish(), id_counter, capacity, pad_token)

    inputs = docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT_BYTES} AS text")
    return map_batches(
        inputs.sortWithinPartitions("doc_id", "text"), pack_partition, _SEQUENCES_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``ids`` and their CRC-32."""
    ids_slice = "substring(ids, int(4 * piece.offset + 1), int(4 * piece.length))"
    pieces = sequences.selectExpr(
        "sequence_id",
        f"inline(transform(pieces, piece -> struct(piece AS piece, {ids_slice} AS ids)))",
    )
    return pieces.selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "crc32(ids) AS ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
        "ids",
    )
