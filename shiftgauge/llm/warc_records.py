"""WARC record serialization and a fault-tolerant reader for corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_MARKER_BYTES = len(_VERSION_LINES[0])
_RECORD_START = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_VERSION_LINE = re.compile(b"|".join(map(re.escape, _VERSION_LINES)))
_HEADER_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.DOTALL)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH = re.compile(r"[0-9]{1,18}")
_READ_BYTES = 2**20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_CUT_OFF = "gzip member is cut off"
_CORRUPT = "gzip member is corrupt"

# Gzip member content is buffered up to this size. Larger members are decompressed again on read.
_MAX_BUFFERED_BYTES = 2**22
_INFLATE_BYTES = 2**13
_MAX_RESTARTS = 256


class Record(NamedTuple):
    """A validated WARC record with lowercase header names."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


class Segment(NamedTuple):
    """The byte range ``[start, end)`` of a file, with either a ``record`` or a ``problem``."""

    start: int
    end: int
    record: Record | None = None
    problem: str | None = None


class _CorruptRecordError(Exception):
    """Raised when no valid record can be parsed at a position."""


def sha1_base32(content: bytes) -> str:
    """Return the Base32 SHA-1 digest commonly used in WARC files, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(
    headers: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record with its length and block digest, optionally as its own gzip member."""
    fields = {**headers, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}".encode()
    record = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, wbits=31) if compress else record


def _has_digest_mismatch(declared_digest: str, block: bytes) -> bool:
    """Return whether a Base32 or hex digest mismatches the block, skipping unknown algorithms."""
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, block).digest()
    encoded_digests = digest.hex(), base64.b32encode(digest).decode().lower().rstrip(
        "="
    )
    return value.rstrip("=") not in encoded_digests


def _has_digest(record: Record) -> bool:
    return (
        record.headers.get("warc-block-digest", "").lower().partition(":")[0]
        in _DIGEST_ALGORITHMS
    )


class _GzipMember:
    """A file-like, bounded-memory view of a gzip member's decompressed content, up to any error.

    An initial pass sets ``end`` or ``problem``, and zlib verifies the CRC-32. That pass also saves
    restart points as (decompressed offset, file position, decompressor) tuples.
    """

    def __init__(self, read: Callable[[int, int], bytes], start: int) -> None:
        self.read = read
        self.restarts = [(0, start, zlib.decompressobj(wbits=31))]
        self.recent = deque(maxlen=4)
        self.length = 0
        self.end = start
        self.problem = None
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        restart_interval = _MAX_BUFFERED_BYTES
        while not decompressor.eof:
            if not (compressed := read(self.end, _INFLATE_BYTES)):
                self.problem = _CUT_OFF
                break
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error:
                self.problem = _CORRUPT
                self.length += self._length_before_error()
                break
            self.end += len(compressed) - len(decompressor.unused_data)
            self.length += len(chunk)
            if self.length <= _MAX_BUFFERED_BYTES:
                chunks.append(chunk)
            if self.length >= self.restarts[-1][0] + restart_interval:
                self.restarts.append((self.length, self.end, decompressor.copy()))
            if len(self.restarts) > _MAX_RESTARTS:
                self.restarts = self.restarts[::2]
                restart_interval = 2 * restart_interval
        is_buffered = self.length <= _MAX_BUFFERED_BYTES and not self.problem
        self.content = b"".join(chunks) if is_buffered else None

    def _length_before_error(self) -> int:
        """Replay the failed chunk byte by byte, since zlib returns no partial output on error."""
        _, position, decompressor = self.restarts[-1]
        decompressor, length = decompressor.copy(), 0
        for start in range(position, self.end, _INFLATE_BYTES):
            decompressor.decompress(self.read(start, _INFLATE_BYTES))
        for byte in self.read(self.end, _INFLATE_BYTES):
            try:
                length += len(decompressor.decompress(bytes([byte])))
            except zlib.error:
                break
            self.end += 1
        return length

    def _inflate(self, decompressor, position: int, length: int) -> tuple[bytes, int]:
        chunks = []
        while length:
            compressed = self.read(position, min(_INFLATE_BYTES, self.end - position))
            chunks.append(decompressor.decompress(compressed, length))
            position += len(compressed) - len(decompressor.unconsumed_tail)
            length -= len(chunks[-1])
        return b"".join(chunks), position

    def size(self) -> int:
        return self.length

    def seek(self, offset: int) -> int:
        """Cache a restart point at the decompressed ``offset`` and return its file position."""
        candidates = (
            point for point in chain(self.restarts, self.recent) if point[0] <= offset
        )
        restart_offset, position, decompressor = max(
            candidates, key=lambda point: point[0]
        )
        decompressor = decompressor.copy()
        for start in range(restart_offset, offset, _READ_BYTES):
            _, position = self._inflate(
                decompressor, position, min(_READ_BYTES, offset - start)
            )
        self.recent.append((offset, position, decompressor))
        return position

    def read_at(self, length: int, offset: int) -> bytes:
        if self.content is not None:
            return self.content[offset : offset + length]
        position = self.seek(offset)
        return self._inflate(self.recent[-1][2].copy(), position, length)[0]


class TolerantWarcReader:
    """Reads a file of gzip members, uncompressed records or both, using a bounded buffer.

    After a validation failure, it resynchronizes at the next gzip member or version line that
    starts a valid record. The yielded segments cover the file, so every byte belongs to a record
    or a gap. Gaps indicate corruption, except for records larger than ``max_record_bytes``. Gzip
    members can be any size and are scanned the same way. All records and gaps inside a member
    share its byte range.
    """

    starts = _RECORD_START

    def __init__(
        self, source: pa.NativeFile | _GzipMember, max_record_bytes: int
    ) -> None:
        self.source = source
        self.size = source.size()
        self.max_record_bytes = max_record_bytes
        self.buffer_start, self.buffer = 0, b""

    def __iter__(self) -> Iterator[Segment]:
        position, gap = 0, None
        while position < self.size:
            try:
                for segment in self._stretches_at(position):
                    if gap:
                        yield gap._replace(end=position)
                    yield segment
                    position, gap = segment.end, None
            except _CorruptRecordError as error:
                gap = gap or Segment(position, self.size, problem=str(error))
                position = self._next_start(position + 1)
        if gap:
            yield gap

    def _read(self, start: int, length: int) -> bytes:
        end = min(start + length, self.size)
        if start >= end:
            return b""
        if start < self.buffer_start or end > self.buffer_start + len(self.buffer):
            read_size = min(max(length, _READ_BYTES), self.size - start)
            self.buffer_start, self.buffer = start, self.source.read_at(
                read_size, start
            )
        return self.buffer[start - self.buffer_start : end - self.buffer_start]

    def _next_start(self, position: int) -> int:
        step = 2**14
        for start in range(position, self.size, step):
            if match := self.starts.search(self._read(start, step + _MARKER_BYTES)):
                return start + match.start()
        return self.size

    def _stretches_at(self, position: int) -> Iterator[Segment]:
        if self._read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
            yield from self._member_at(position)
        else:
            record, end = self._plain_record(position)
            yield Segment(position, end, record)

    def _member_at(self, position: int) -> Iterator[Segment]:
        member = _GzipMember(self._read, position)
        if member.problem:
            yield from self._before_damage(member, position)
            raise _CorruptRecordError(member.problem)
        segments = iter(_MemberContentReader(member, self.max_record_bytes))
        head = list(islice(segments, 2))
        if not any(segment.record for segment in head):
            raise _CorruptRecordError(head[0].problem if head else "no version line")
        for _, _, record, problem in chain(head, segments):
            yield Segment(position, member.end, record, problem)

    def _before_damage(self, member: _GzipMember, position: int) -> Iterator[Segment]:
        """Yield the segments of a truncated or corrupt member up to its last valid record.

        In a corrupt member, only records with a verified digest count as valid. A record that
        spans the member's entire content is rejected along with the member.
        """

        def is_valid(segment: Segment) -> bool:
            if not segment.record or segment.end - segment.start == member.length:
                return False
            return member.problem == _CUT_OFF or _has_digest(segment.record)

        segments = _MemberContentReader(member, self.max_record_bytes)
        if not (
            valid_end := max(
                (segment.end for segment in filter(is_valid, segments)), default=0
            )
        ):
            return
        # The decompressor reads ahead, so stop early to avoid consuming data past the corruption.
        end = member.seek(valid_end - len(_BLANK_LINE)) - 1
        for segment in segments:
            if is_valid(segment):
                yield Segment(position, end, segment.record)
            elif segment.end < valid_end:
                yield Segment(position, end, problem=segment.problem or member.problem)

    def _headers(self, position: int) -> tuple[dict[str, str], int]:
        """Return the parsed headers and block start offset of the record at ``position``."""
        if self._read(position, _MARKER_BYTES) not in _VERSION_LINES:
            raise _CorruptRecordError("no version line")
        read_size = 2**11
        while (length := self._read(position, read_size).find(_BLANK_LINE)) < 0:
            if read_size >= min(self.size - position, self.max_record_bytes):
                raise _CorruptRecordError("header has no end")
            read_size *= 2
        text = self._read(position, length).decode(errors="replace")
        fields = [
            _HEADER_FIELD.fullmatch(line)
            for line in _HEADER_CONTINUATION.sub(" ", text).split("\r\n")[1:]
        ]
        if not all(fields):
            raise _CorruptRecordError("header is malformed")
        # A truncated header merges with the next record's, producing duplicate type or ID fields.
        names = [field[1].lower() for field in fields]
        if any(
            names.count(name) != 1
            for name in ("warc-type", "warc-record-id", "content-length")
        ):
            raise _CorruptRecordError("mandatory field is absent or repeated")
        headers = {name: field[2].strip(" \t") for name, field in zip(names, fields)}
        return headers, position + length + len(_BLANK_LINE)

    def _plain_record(self, position: int) -> tuple[Record, int]:
        headers, start = self._headers(position)
        if not _CONTENT_LENGTH.fullmatch(headers["content-length"]):
            raise _CorruptRecordError("length is unreadable")
        length = int(headers["content-length"])
        if self._read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
            raise _CorruptRecordError("record does not end at its length")
        if length > self.max_record_bytes:
            raise _CorruptRecordError("record is too large")
        block = self._read(start, length)
        if _has_digest_mismatch(headers.get("warc-block-digest", ""), block):
            raise _CorruptRecordError("block digest differs")
        return Record(headers, block), start + length + len(_BLANK_LINE)


class _MemberContentReader(TolerantWarcReader):
    """Reads a gzip member's decompressed content, where only a version line starts a record."""

    starts = _VERSION_LINE

    def _member_at(self, position: int) -> Iterator[Segment]:
        raise _CorruptRecordError("no version line")
