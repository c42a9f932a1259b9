"""Tests for sequence packing with harmonic bin packing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shiftgauge.llm.packing import explode_pieces, pack, piece_lengths
from shiftgauge.llm.queries import packed_pieces
from tests.llm.corpora import count_row_occurrences, documents, make_edge_case_rows


def test_remainder_is_split_only_when_padding_exceeds_limit():
    assert piece_lengths(2048 + 510, 1024, 0.02) == [1024, 1024, 510]
    assert piece_lengths(700, 1024, 0.02) == [512, 170, 18]
    assert piece_lengths(700, 1024, 1.0) == [700]
    assert all(sum(piece_lengths(n, 100, 0)) == n for n in range(1, 400))


def test_size_class_packs_fixed_piece_count_per_sequence(spark, encoder):
    rows = [(n, " a" * (3 if n % 2 else 5)) for n in range(24)]
    sequences = pack(
        documents(spark, rows, partitions=1), encoder, capacity=12
    ).collect()
    shapes = Counter(tuple(piece.length for piece in row.pieces) for row in sequences)
    assert shapes == {(4, 4, 4): 4, (6, 6): 6}


@pytest.mark.parametrize(("words", "padded"), [(3, 4), (4, 12), (7, 8), (11, 12)])
def test_power_of_two_length_is_not_padded(spark, encoder, ids_of, words, padded):
    (sequence,) = pack(
        documents(spark, [(1, " a" * words)]), encoder, 12, max_padding=1
    ).collect()
    expected = ids_of(" a" * words) + [0] * (padded - words - 1)
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected


def test_packing_edge_case_rows_is_lossless_and_order_independent(
    spark, encoder, ids_of
):
    pieces_df = explode_pieces(
        pack(
            documents(spark, make_edge_case_rows(), partitions=1), encoder, capacity=100
        )
    )
    expected = Counter()
    for doc_id, text in make_edge_case_rows():
        ids, start = np.array(ids_of(text), "<u4"), 0
        for length in piece_lengths(len(ids), 100, 0.02):
            expected[
                doc_id, start, len(ids), ids[start : start + length].tobytes()
            ] += 1
            start += length
    assert (
        count_row_occurrences(pieces_df, "doc_id", "start", "doc_tokens", "ids")
        == expected
    )
    reversed_df = documents(spark, make_edge_case_rows()[::-1], partitions=1)
    assert count_row_occurrences(
        explode_pieces(pack(reversed_df, encoder, capacity=100))
    ) == count_row_occurrences(pieces_df)


def test_pieces_cover_corpus_contiguously_with_little_padding(
    spark, small, sample, ids_of
):
    pieces = packed_pieces(spark, small).collect()
    ids = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in sample}
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : doc_offsets[piece.doc_id]]
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(values) for doc_id, values in ids.items()}
    assert max(sequence_lengths.values()) == 1024
    assert sum(sequence_lengths.values()) > 0.99 * 1024 * len(sequence_lengths)


def test_empty_input_produces_no_sequences(spark, encoder):
    assert explode_pieces(pack(documents(spark, []), encoder)).count() == 0
