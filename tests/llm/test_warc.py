"""Tests for reading and writing WARC files, using synthetic pages and deliberate corruption."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftgauge.llm import warc
from shiftgauge.llm.queries import stored_pages
from shiftgauge.llm.warc_records import TolerantWarcReader, format_record
from shiftgauge.operators.frames import create_small_df
from tests.llm.corpora import count_row_occurrences, make_sentence

SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def record(record_id: int, compress: bool, block: bytes | None = None) -> bytes:
    headers = {"WARC-Type": "resource", "WARC-Record-ID": record_id}
    return format_record(
        headers,
        make_sentence(record_id, 60).encode() if block is None else block,
        compress,
    )


def recover_records_and_gaps(
    content: bytes, max_record_bytes: int = 2**24
) -> list[int | str]:
    """Return each record's ID and each gap's error, asserting that together they cover the file."""
    segments = list(TolerantWarcReader(pa.BufferReader(content), max_record_bytes))
    spans = sorted({(segment.start, segment.end) for segment in segments})
    assert [0, *(end for _, end in spans)] == [
        *(start for start, _ in spans),
        len(content),
    ]
    return [s.problem or int(s.record.headers["warc-record-id"]) for s in segments]


def pages(spark, rows):
    df = create_small_df(spark, rows, "page_id bigint, url string, html string")
    return df.withColumns(
        dict.fromkeys(["page", "digest", "text", "original"], F.lit(0))
    )


def reference_summary(rows, min_dedup_bytes: int = 0) -> Counter:
    summary = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = (
            n
            for n, _, other_html in rows
            if (other_html or "") == (html or "") and n is not None
        )
        response_id = (
            max(matching_ids, default=None)
            if len(payload) >= min_dedup_bytes
            else page_id
        )
        outcome = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        summary[page_id, len(payload), digest, *outcome] += 1
    return summary


def test_each_corruption_type_affects_only_the_corrupt_record():
    uncompressed = record(1, False)
    compressed = record(1, True)
    cases = {
        b"\0\x1f\x8b\x08 noise WARC/1.1\r\n": "no version line",
        compressed[:-6] + b"\xff" + compressed[-5:]: "gzip member is corrupt",
        uncompressed[:-20] + b"#" + uncompressed[-19:]: "block digest differs",
        uncompressed[:-50]: "record does not end at its length",
        uncompressed[:25]: "mandatory field is absent or repeated",
        uncompressed.replace(
            b"Length: ", b"Length: 99999999"
        ): "record does not end at its length",
        uncompressed.replace(b"Length: ", b"Length: -"): "length is unreadable",
        uncompressed.replace(b"Type:", b"Type"): "header is malformed",
        gzip.compress(b"not a record"): "no version line",
    }
    for corrupted, expected_error in cases.items():
        assert recover_records_and_gaps(
            record(0, True) + corrupted + record(2, False) + record(3, True)
        ) == [0, expected_error, 2, 3]
    assert recover_records_and_gaps(uncompressed + compressed[:-9]) == [
        1,
        "gzip member is cut off",
    ]
    assert recover_records_and_gaps(compressed + uncompressed[:30]) == [
        1,
        "header has no end",
    ]
    assert recover_records_and_gaps(
        record(0, True, bytes(10**6)) + uncompressed, 10**4
    ) == ["record is too large", 1]
    assert recover_records_and_gaps(b"") == []


@pytest.mark.parametrize("compress", [True, False])
def test_recovers_all_intact_records_after_random_corruption(compress):
    rng = random.Random(8)
    for _ in range(200):
        records = [record(n, compress) for n in range(8)]
        corrupted_indices = rng.sample(range(8), 3)
        for n in corrupted_indices:
            start, end = sorted(rng.sample(range(len(records[n]) + 1), 2))
            records[n] = (
                records[n][:start] + rng.randbytes(rng.randrange(9)) + records[n][end:]
            )
        segments = TolerantWarcReader(pa.BufferReader(b"".join(records)), 2**24)
        blocks = {segment.record.block for segment in segments if segment.record}
        assert {
            make_sentence(n, 60).encode()
            for n in range(8)
            if n not in corrupted_indices
        } <= blocks
        assert blocks <= {make_sentence(n, 60).encode() for n in range(8)}


def test_reads_third_party_layouts_and_treats_nested_records_as_payload():
    folded_header_record = b"WARC/1.0\r\nwarc-type: a\r\n b\r\nWARC-Record-ID: 4\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    multi_record_member = gzip.compress(record(1, False) + record(2, False))
    large_record = record(5, True, random.Random(1).randbytes(3 * 2**20))
    nested_record = record(3, False, record(9, False))
    assert recover_records_and_gaps(
        multi_record_member + nested_record + folded_header_record + large_record
    ) == [1, 2, 3, 4, 5]


def test_size_limit_applies_per_record_within_gzip_member():
    sizes = [50_000] * 100 + [200_000] + [50_000] * 100
    records = [
        record(n, False, random.Random(n).randbytes(size))
        for n, size in enumerate(sizes)
    ]
    content = gzip.compress(b"".join(records), 1) + record(201, True)
    assert recover_records_and_gaps(content, 100_000) == [
        *range(100),
        "record is too large",
        *range(101, 202),
    ]


def test_corrupt_record_does_not_affect_others_in_same_gzip_member():
    records = [record(n, False) for n in range(5)]
    records[0] = records[0][:-50]
    records[2] = records[2][:-20] + b"#" + records[2][-19:]
    assert recover_records_and_gaps(
        gzip.compress(b"".join(records)) + record(5, True)
    ) == ["record does not end at its length", 1, "block digest differs", 3, 4, 5]


@pytest.mark.parametrize("level", [0, 6])
def test_records_before_gzip_corruption_are_read_exactly_once(level):
    records = [record(n, False, random.Random(n).randbytes(1000)) for n in range(20)]
    member = gzip.compress(b"".join(records), level)
    assert recover_records_and_gaps(member[:-500]) == [
        *range(19),
        "gzip member is cut off",
    ]
    bad_crc_member = member[:-8] + bytes(4) + member[-4:]
    assert recover_records_and_gaps(bad_crc_member + record(20, True)) == [
        *range(20),
        "gzip member is corrupt",
        20,
    ]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(("least_bytes", "compress"), [(0, True), (5, False)])
def test_edge_case_pages_round_trip(spark, tmp_path, least_bytes, compress):
    rows = [
        *((n, f"http://example.org/{n}", "<p>same 😀</p>") for n in range(100)),
        (99, "http://example.org/99", "<p>same 😀</p>"),
        (None, None, "<p>same 😀</p>"),
        (None, "", "without an id"),
        (200, "http://example.org/\r\n\r\nWARC-Type: x", None),
        (201, "http://example.org/" + "é" * 100_000, ""),
        (201, None, "\r\n\r\nWARC/1.1\r\n" + "long " * 500_000),
    ]
    output_dir = f"{tmp_path}/a folder 100%"
    written_count = warc.write_archives(
        pages(spark, rows), output_dir, None, least_bytes, compress, 5_000
    )
    segments_df = warc.read_archives(spark, output_dir)
    archived_df = warc.extract_pages(segments_df)
    assert written_count == len(rows) == segments_df.count()
    assert count_row_occurrences(archived_df, *SUMMARY_COLUMNS) == reference_summary(
        rows, least_bytes
    )
    payloads = {payload for (payload,) in count_row_occurrences(archived_df, "payload")}
    assert payloads == {None, *((html or "").encode() for _, _, html in rows)}
    ids = segments_df.selectExpr(
        "headers['warc-record-id']", "headers['warc-refers-to']"
    ).collect()
    assert {target_id for _, target_id in ids if target_id} <= {
        record_id for record_id, _ in ids
    }


def test_quarantines_corrupt_range_and_recovers_other_pages(spark, tmp_path):
    rows = [(n, "http://example.org/", make_sentence(n, 100)) for n in range(10)]
    warc.write_archives(pages(spark, rows).coalesce(1), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n") == 10
    start, end = sorted(
        count_row_occurrences(warc.read_archives(spark, str(tmp_path)), "start", "end")
    )[4]
    with path.open("r+b") as file:
        file.seek(start + 50)
        file.write(b"damage")
    segments_df = warc.read_archives(spark, str(tmp_path))
    assert list(
        count_row_occurrences(warc.get_quarantined_ranges(segments_df), "start", "end")
    ) == [(start, end)]
    assert count_row_occurrences(
        warc.extract_pages(segments_df), *SUMMARY_COLUMNS
    ) == reference_summary(rows[:4] + rows[5:])


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.write_archives(pages(spark, []), str(tmp_path)) == 0
    assert warc.read_archives(spark, str(tmp_path)).count() == 0


def test_sample_pages_round_trip(spark, small):
    rows = spark.read.parquet(f"{small}/pages.parquet").collect()
    assert count_row_occurrences(stored_pages(spark, small)) == reference_summary(rows)
