"""Tests for patched frame-of-reference (PFOR) encoding and the token files that use it."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftgauge.errors import DataError
from shiftgauge.llm import pfor
from shiftgauge.llm.queries import stored_tokens
from shiftgauge.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import documents, make_edge_case_rows, make_sentence


@given(
    st.integers(1, 1500), st.integers(0, 32), st.integers(0, 32), st.floats(0.1, 100)
)
@settings(deadline=None, database=None, max_examples=300)
def test_blocks_round_trip(length, typical_bits, outlier_bits, percentile):
    rng = np.random.default_rng(length)
    upper_bounds = np.where(rng.random(length) < 0.05, 2**outlier_bits, 2**typical_bits)
    values = rng.integers(0, upper_bounds).astype("<u4")
    encoded, block_offsets = pfor.encode(values, percentile)
    assert np.array_equal(pfor.decode(encoded, block_offsets[:-1])[:length], values)


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = (1000 + np.arange(256) % 4).astype("<u4")
    values[9] = 1000 + (0x1234 << 2) + 1
    encoded, block_offsets = pfor.encode(values, 90)
    header = (1000).to_bytes(4, "little") + bytes([2, 1, 2])
    assert encoded.tobytes() == header + bytes([0b11100100] * 64) + bytes(
        [9, 0x34, 0x12]
    )
    assert block_offsets.tolist() == [0, 74]


@pytest.mark.usefixtures("as_if_huge")
def test_edge_case_rows_round_trip_in_order(spark, encoder, ids_of, tmp_path):
    output_dir = f"{tmp_path}/a folder 100%"
    write_token_files(documents(spark, make_edge_case_rows()), encoder, output_dir)
    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = Counter(
        (doc_id, np.array(ids_of(text), "<u4").tobytes())
        for doc_id, text in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.ids) for row in stored_rows) == expected
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [*sorted(doc_ids[:-3]), None, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert read_manifest(spark, output_dir).count() > 1


def test_task_rolls_over_to_new_file_at_token_threshold(spark, encoder, tmp_path):
    docs_df = spark.range(5).selectExpr(
        "id AS doc_id", "repeat(' international', 160000) AS text"
    )
    write_token_files(docs_df, encoder, str(tmp_path), file_tokens=300_000)
    manifest = read_manifest(spark, str(tmp_path)).collect()
    assert sorted(row.n_documents for row in manifest) == [1, 2, 2]
    start_offsets = (
        read_token_files(spark, str(tmp_path)).select("doc_id", "start").collect()
    )
    assert sorted(start_offsets) == [(n, n * 160_001) for n in range(5)]


def test_supports_range_reads_and_detects_corruption(spark, encoder, ids_of, tmp_path):
    text = make_sentence(1, 1000)
    write_token_files(documents(spark, [(1, text)]), encoder, str(tmp_path))
    content = next(tmp_path.glob("*.tokens")).read_bytes()
    assert len(content) < 2.2 * len(ids_of(text))
    token_file = TokenFile(pa.BufferReader(content), "whole")
    for start, end in [(0, 1), (255, 257), (256, 512), (700, len(ids_of(text)))]:
        assert token_file.read(start, end).tolist() == ids_of(text)[start:end]

    # Deliberately corrupt copies of the file by truncating it or flipping one bit in each section.
    bit_flipped = (
        content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        for offset in (4, 99, -40, -9)
    )
    for corrupted in [b"", content[:-1], *bit_flipped]:
        with pytest.raises(DataError, match="copy is damaged"):
            TokenFile(pa.BufferReader(corrupted), "copy").read_documents(slice(0, 1))
    with pytest.raises(DataError, match="not empty"):
        write_token_files(documents(spark, [(1, text)]), encoder, str(tmp_path))


def test_empty_input_produces_empty_store(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), encoder, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_corpus_round_trips(spark, small, sample, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(sample):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(stored_tokens(spark, small).collect()) == expected
