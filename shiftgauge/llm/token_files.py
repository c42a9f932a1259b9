"""Store a tokenized corpus as compact binary files with random access.

A directory contains ``.tokens`` files, whose names sort in token stream order, and a Parquet
manifest, written last, with each file's global token offset. File layout:

    blocks     concatenated token ids of all documents, in the block format described in ``pfor``
    index      uint64 start offset per block, followed by the end offset of the last block
    documents  per document: int64 id, uint8 null id flag, int64 token count, uint32 CRC-32
    footer     uint64 block count, uint64 document count, uint32 CRC-32 of index and documents,
               8-byte magic
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.errors import DataError
from shiftgauge.llm import pfor, task_files
from shiftgauge.llm.arrays import to_binary_array, lengths_to_offsets, slices
from shiftgauge.llm.documents import DOC_ID, TEXT_BYTES
from shiftgauge.llm.tables import store
from shiftgauge.llm.tasks import Batches, Columns, map_batches, text_chunks
from shiftgauge.llm.tokens import ID_TYPE, Encoder
from shiftgauge.operators.ordered import add_running_totals
from shiftgauge.sources import files
from shiftgauge.sources.scratch import temporary_tables

_MAGIC = b"PFORTOK1"
_FOOTER = struct.Struct("<QQI8s")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8"), ("crc", "<u4")]
)
_MANIFEST = "manifest.parquet"


def _checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    return [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())]


class _FileWriter:
    """Appends documents to a token file, buffering only metadata and one partial block."""

    def __init__(self, stream: pa.NativeFile, percentile: float) -> None:
        self.stream = stream
        self.percentile = percentile
        self.waiting = np.empty(0, ID_TYPE)
        self.index = [lengths_to_offsets([])]
        self.documents: list[np.ndarray] = []
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        fields = (
            doc_ids.fill_null(0),
            doc_ids.is_null(),
            np.diff(offsets),
            _checksums(ids, offsets),
        )
        self.documents.append(
            np.rec.fromarrays(list(map(np.asarray, fields)), _DOCUMENT_DTYPE)
        )
        self.n_tokens += len(ids)
        ids = np.concatenate([self.waiting, ids])
        full_blocks, self.waiting = np.split(
            ids, [len(ids) - len(ids) % pfor.BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def _write_blocks(self, ids: np.ndarray) -> None:
        batch_size = 2048 * pfor.BLOCK_SIZE
        for start in range(0, len(ids), batch_size):
            encoded, offsets = pfor.encode(
                ids[start : start + batch_size], self.percentile
            )
            self.stream.write(encoded)
            self.index.append(self.index[-1][-1] + offsets[1:])

    def finish(self) -> tuple[int, int, int]:
        """Finalize the file and return its document, token and byte counts."""
        self._write_blocks(self.waiting)
        index = np.concatenate(self.index).astype("<u8")
        documents = np.concatenate(self.documents)
        metadata = index.tobytes() + documents.tobytes()
        self.stream.write(metadata)
        self.stream.write(
            _FOOTER.pack(len(index) - 1, len(documents), zlib.crc32(metadata), _MAGIC)
        )
        return len(documents), self.n_tokens, self.stream.tell()


class TokenFile:
    """Random-access token file reader that decodes only the blocks covering a requested range."""

    def __init__(self, source: pa.NativeFile, name: str) -> None:
        self.source = source
        self.damage = DataError(f"{name} is damaged, or is not a token file")
        footer_start = source.size() - _FOOTER.size
        if footer_start < 0:
            raise self.damage
        n_blocks, n_docs, crc, magic = _FOOTER.unpack(
            source.read_at(_FOOTER.size, footer_start)
        )
        index_bytes = 8 * (n_blocks + 1)
        metadata_bytes = index_bytes + n_docs * _DOCUMENT_DTYPE.itemsize
        if magic != _MAGIC or metadata_bytes > footer_start:
            raise self.damage
        metadata = source.read_at(metadata_bytes, footer_start - metadata_bytes)
        if zlib.crc32(metadata) != crc:
            raise self.damage
        self.index = np.frombuffer(metadata[:index_bytes], "<i8")
        self.documents = np.frombuffer(metadata[index_bytes:], _DOCUMENT_DTYPE)
        self.bounds = lengths_to_offsets(self.documents["n_tokens"])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, relative to the start of this file."""
        if not 0 <= start < end <= self.bounds[-1]:
            raise IndexError(f"{start} to {end} is no part of {self.bounds[-1]} tokens")
        first_block, offset = divmod(start, pfor.BLOCK_SIZE)
        index = self.index[first_block : (end - 1) // pfor.BLOCK_SIZE + 2]
        encoded = np.frombuffer(
            self.source.read_at(index[-1] - index[0], index[0]), np.uint8
        )
        try:
            return pfor.decode(encoded, index[:-1] - index[0])[
                offset : offset + end - start
            ]
        except (IndexError, ValueError) as error:
            raise self.damage from error

    def read_documents(self, doc_slice: slice) -> pa.Array:
        """Return the token ids of each document in a contiguous slice, verifying checksums."""
        offsets = self.bounds[doc_slice.start : doc_slice.stop + 1]
        ids = self.read(offsets[0], offsets[-1])
        if (
            _checksums(ids, offsets - offsets[0])
            != self.documents["crc"][doc_slice].tolist()
        ):
            raise self.damage
        return to_binary_array(ids, offsets - offsets[0])


def _write_file(
    path: str, chunks: Iterable[tuple], percentile: float, target_tokens: int
) -> tuple:
    with task_files.create(path) as stream:
        writer = _FileWriter(stream, percentile)
        for chunk in chunks:
            writer.add(*chunk)
            if writer.n_tokens >= target_tokens:
                break
        return writer.finish()


def write_token_files(
    docs_df: DataFrame,
    encoder: Encoder,
    output_dir: str,
    percentile: float = 90,
    file_tokens: int = 2**26,
) -> None:
    """Tokenize all documents and write them to a new directory in ascending ``doc_id`` order.

    Each block's bit width fits ``percentile`` percent of its token ids. A task rolls over to a new
    file once the current one reaches ``file_tokens``. Null or empty text is stored as just the
    end-of-document token. Null document ids sort last, ties are broken by a hash of the text, and
    duplicate rows are preserved. Empty input produces only a manifest. The texts are shuffled
    once, before tokenization.
    """
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, not {percentile!r}"
        )
    output_path = task_files.prepare_output_dir(docs_df.sparkSession, output_dir)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        chunks = text_chunks(batches, 4 * 2**20)
        encoded = ((chunk["doc_id"], *encoder.encode(texts)) for chunk, texts in chunks)
        for file_index, first in enumerate(encoded):
            name = task_files.part_name(file_index, ".tokens")
            stats = _write_file(
                f"{output_path}/{name}",
                chain([first], encoded),
                percentile,
                file_tokens,
            )
            yield [[value] for value in (name, *stats)]

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    texts_df = docs_df.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT_BYTES} AS text")
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
    with temporary_tables(docs_df.sparkSession):
        stats_df = store(map_batches(sorted_df, write_partition, schema), "token-files")
        totals_df = add_running_totals(stats_df, [], ["file"], ["n_tokens"])
        manifest_df = totals_df.selectExpr(
            *stats_df.columns, "running_n_tokens - n_tokens AS start"
        )
        manifest_df.write.parquet(f"{output_path}/{_MANIFEST}")


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``n_documents``, ``n_tokens``, ``n_bytes`` and token offset ``start`` per ``file``."""
    return spark.read.parquet(f"{input_dir}/{_MANIFEST}")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode a directory of token files into one row per document, using one task per file.

    ``start`` is the document's global token offset, and ``ids`` holds its ``n_tokens`` token ids as
    little-endian unsigned 32-bit integers. A corrupt file fails the job with an error naming it.
    """
    input_dir = files.qualify_path(spark, str(input_dir))

    def read_file(name: str, file_offset: int) -> Iterator[Columns]:
        with task_files.open_file(f"{input_dir}/{name}") as source:
            reader = TokenFile(source, name)
            for doc_slice in slices(reader.documents["n_tokens"], 2**19):
                metadata = reader.documents[doc_slice]
                doc_ids = pa.array(
                    metadata["doc_id"].copy(), mask=metadata["is_null"].copy()
                )
                starts = file_offset + reader.bounds[doc_slice]
                yield doc_ids, starts, metadata[
                    "n_tokens"
                ].copy(), reader.read_documents(doc_slice)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from read_file(entry["file"], entry["start"])

    manifest_df = read_manifest(spark, input_dir).select("file", "start")
    partitioned_df = manifest_df.repartitionByRange(max(manifest_df.count(), 1), "file")
    return map_batches(
        partitioned_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
