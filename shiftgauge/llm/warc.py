"""Write web pages to WARC files with payload deduplication, and read arbitrary WARC files."""

from __future__ import annotations

import base64
import datetime
import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.llm import task_files
from shiftgauge.llm.tables import join_salted, store, total
from shiftgauge.llm.tasks import Batches, Columns, map_batches, text_chunks
from shiftgauge.llm.warc_records import (
    TolerantWarcReader,
    Segment,
    format_record,
    sha1_base32,
)
from shiftgauge.operators.frames import aggregate
from shiftgauge.operators.lookup import Lookup
from shiftgauge.sources import files
from shiftgauge.sources.scratch import temporary_tables

_log = logging.getLogger(__name__)

# WARC 1.1 profile for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")

_SEGMENT_SCHEMA = """
    file string, start bigint, end bigint, problem string,
    headers map<string, string>, http_headers binary, payload binary, payload_digest string
"""


def _make_record_id(page_id: int | None, digest: str, url: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _escape_target_uri(url: bytes | None) -> str:
    """Percent-encode spaces and ASCII control characters in a URL to prevent header injection."""
    text = url.decode(errors="replace") if url else "about:blank"
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), text)


def _format_page_record(row: dict, date: str, compress: bool) -> bytes:
    page_id = row["page"]["page_id"]
    url = _escape_target_uri(row["url"])
    original = row["original"]
    digest = base64.b32encode(row["page"]["digest"]).decode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest, url),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(row["text"])
    )
    if not original:
        return format_record(headers, http_headers + row["text"], compress)
    original_url = _escape_target_uri(original["url"])
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(original["page_id"], digest, original_url),
        "WARC-Refers-To-Target-URI": original_url,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return format_record(headers | revisit_headers, http_headers, compress)


def _find_revisits(pages_df: DataFrame) -> DataFrame:
    """Map each ``page`` with a duplicate payload to its ``original`` without shuffling payloads."""
    digests_df = store(pages_df.select("page", "page.digest", "url"), "digests")
    payloads_df = aggregate(
        digests_df,
        ["digest"],
        weight="count(*)",
        original="max(struct(page.page_id, url))",
    )
    duplicates_df = store(payloads_df.filter("weight > 1"), "repeated-payloads")
    joined_df = join_salted(digests_df.drop("url"), duplicates_df, "digest", "page")
    revisits_df = joined_df.filter("NOT page.page_id <=> original.page_id")
    return revisits_df.select("page", "original").distinct()


def _write_file(path: str, records: Iterable[bytes], target_bytes: int) -> int:
    with task_files.create(path) as stream:
        for n_records, record in enumerate(records, 1):
            stream.write(record)
            if stream.tell() >= target_bytes:
                break
    return n_records


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime.datetime | None = None,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 2**30,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    ``page_id`` becomes the response record and the others become revisit records. Rows tied for the
    largest id are all responses, and null ids rank lowest. Null HTML is written as an empty payload,
    and a null or empty URL as ``about:blank``. ``output_dir`` must be new or empty. A ``_SUCCESS``
    marker is written last, and is the only output for empty input.
    """
    spark = pages_df.sparkSession
    output_path = task_files.prepare_output_dir(spark, output_dir)
    captured_at_utc = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Iterator[Columns]:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk, _ in text_chunks(batches)
        )
        records = (_format_page_record(row, date, compress) for row in rows)
        for file_index, first in enumerate(records):
            name = task_files.part_name(file_index, ".warc.gz" if compress else ".warc")
            yield [
                [
                    _write_file(
                        f"{output_path}/{name}", chain([first], records), file_bytes
                    )
                ]
            ]

    payload_expr = "binary(coalesce(string(html), ''))"
    keyed_df = pages_df.selectExpr(
        f"struct(bigint(page_id) AS page_id, unhex(sha1({payload_expr})) AS digest) AS page",
        "binary(string(url)) AS url",
        f"{payload_expr} AS text",
    )
    with temporary_tables(spark):
        revisits_df = store(
            _find_revisits(keyed_df.filter(f"length(text) >= {min_revisit_bytes}")),
            "revisits",
        )
        joined_df = Lookup(revisits_df, "page").attach(keyed_df, "left")
        # Sort deterministically so that a retried task writes the same files.
        sorted_df = joined_df.sortWithinPartitions("page.page_id", "page.digest", "url")
        n_records = total(
            map_batches(sorted_df, write_partition, "n_records bigint"), "n_records"
        )
    files.write_bytes(spark, f"{output_path}/_SUCCESS", b"")
    return n_records


def _row(path: str, segment: Segment) -> tuple:
    start, end, record, error = segment
    if error:
        _log.warning("quarantined bytes %d to %d of %s: %s", start, end, path, error)
        return path, start, end, error, None, None, None, None
    payload = record.payload
    http_headers = record.block[: len(record.block) - len(payload)]
    return (
        path,
        start,
        end,
        None,
        record.headers,
        http_headers,
        payload,
        sha1_base32(payload),
    )


def _read_file(path: str, max_record_bytes: int) -> Iterator[Columns]:
    rows, batch_bytes = [], 0
    with task_files.open_file(path) as source:
        for segment in TolerantWarcReader(source, max_record_bytes):
            rows.append(_row(path, segment))
            batch_bytes += 1024 + (len(segment.record.block) if segment.record else 0)
            if batch_bytes >= 4 * 2**20:
                yield list(map(list, zip(*rows)))
                rows, batch_bytes = [], 0
    if rows:
        yield list(map(list, zip(*rows)))


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 2**28
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a path, tolerating corrupt data.

    Each row covers the byte range from ``start`` to ``end`` of a ``file``. A valid record has its
    WARC ``headers`` (with lowercase names), ``http_headers``, ``payload`` and a computed
    ``payload_digest``. Bytes outside any valid record are quarantined: the range is logged and
    returned with only the first error, in ``problem``. Each task streams whole files, one record at
    a time. Records that exceed ``max_record_bytes`` when decompressed are quarantined as too large.
    A gzip member may be of any size, and all records and gaps within it share its byte range.
    """

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for file_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            yield from _read_file(file_path, max_record_bytes)

    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    paths_df = (
        spark.read.format("binaryFile")
        .options(**options)
        .load(str(path))
        .select("path")
    )
    return map_batches(paths_df, read_partition, _SEGMENT_SCHEMA)


def get_quarantined_ranges(segments_df: DataFrame) -> DataFrame:
    """Return the byte ranges skipped by ``read_archives``, with the reason for each."""
    return segments_df.filter("problem IS NOT NULL").select(
        "file", "start", "end", "problem"
    )


def extract_pages(segments_df: DataFrame) -> DataFrame:
    """Return response and revisit records with the size and digest of their full payload.

    For responses, both are computed from ``payload``. Revisits have no payload, so both are read
    from their headers.
    """
    is_revisit = "headers['warc-type'] = 'revisit'"
    declared_bytes = (
        r"regexp_extract(string(http_headers), '(?i)\ncontent-length: *([0-9]+)', 1)"
    )
    declared_digest = "substring_index(headers['warc-payload-digest'], ':', -1)"
    return segments_df.filter(
        "headers['warc-type'] IN ('response', 'revisit')"
    ).selectExpr(
        "try_cast(headers['page-id'] AS BIGINT) AS page_id",
        f"if({is_revisit}, try_cast({declared_bytes} AS BIGINT), length(payload)) AS payload_bytes",
        f"if({is_revisit}, {declared_digest}, payload_digest) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "try_cast(headers['refers-to-page-id'] AS BIGINT) AS refers_to",
        "headers['warc-target-uri'] AS url",
        f"if({is_revisit}, NULL, payload) AS payload",
    )
