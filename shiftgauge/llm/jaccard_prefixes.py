"""Prefix filtering for the Jaccard join, based on corpus-wide shingle frequencies.

Under a global shingle ordering, two similar sets must share a shingle within their prefixes (the
first few shingles of each). Ordering by ascending frequency keeps boilerplate out of the prefixes,
and sets with no shared shingle in their prefix are pruned.

Sets are stored in blocks, and each block stores one key per distinct shingle. Counts are therefore
pre-aggregated to one entry per block, even for the most frequent shingle. Key collisions can add
false-positive candidates but never cause false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from shiftgauge.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    compress,
    decompress,
    one_list,
    ranges,
    run_starts,
)
from shiftgauge.llm.documents import DOCUMENT_KEY_TYPE, to_keyed_bytes
from shiftgauge.llm.shingles import bitmap, shingle_sets
from shiftgauge.llm.tables import shuffle_partitions, store, total
from shiftgauge.llm.tasks import (
    Batches,
    Columns,
    task_id_offset,
    map_batches,
    text_chunks,
)

_KEY_SPACE_SIZE = 2**48
_KEYS_PER_BUCKET = 2**21

_BLOCKS_SCHEMA = f"""
    block bigint, row_id array<bigint>, document array<{DOCUMENT_KEY_TYPE}>,
    size array<bigint>, digest array<binary>, bitmap array<binary>,
    n_keys bigint, gaps binary, counts binary, owners binary
"""
_REQUESTS_SCHEMA = "bucket bigint, asker bigint, keys binary, counts binary"
_RESPONSES_SCHEMA = "bucket bigint, asker bigint, levels binary, shared_keys binary"
_PREFIX_COLUMNS = ["set_id", "size", "shingle", "remaining"]


def shingle_blocks(
    docs: DataFrame, words: int, block_bytes: int = 4 * 2**20
) -> DataFrame:
    """Shingle all documents in a single pass and materialize the sets as blocks.

    A block lists each row's ``document`` key and the ``size``, 128-bit ``digest`` and ``bitmap`` of
    its set. Shingle keys are delta-encoded in ``gaps``. For each key, ``counts`` holds the number
    of distinct sets containing it and ``owners`` holds their indices within the block.
    """

    def build_blocks(batches: Batches) -> Iterator[Columns]:
        block_id = task_id_offset()
        for chunk, texts in text_chunks(batches, block_bytes):
            sets = shingle_sets(texts, words)
            sizes = np.fromiter(map(len, sets), np.int64)
            digests = list(map(xxhash.xxh3_128_digest, sets))
            row_ids = block_id + np.arange(len(sets))
            doc_columns = (
                row_ids,
                chunk["document"],
                sizes,
                digests,
                list(map(bitmap, sets)),
            )

            distinct_indices = np.flatnonzero(~pd.Index(digests).duplicated())
            keys = np.concatenate([sets[i] for i in distinct_indices]) & (
                _KEY_SPACE_SIZE - 1
            )
            order = keys.argsort()
            keys = keys[order]
            set_indices = np.repeat(distinct_indices, sizes[distinct_indices])[order]
            starts = np.flatnonzero(run_starts(keys))
            postings = (
                np.diff(keys[starts], prepend=0),
                np.diff(starts, append=len(keys)),
                set_indices,
            )
            compressed_postings = ([compress(values)] for values in postings)
            yield [block_id], *map(one_list, doc_columns), [
                len(starts)
            ], *compressed_postings
            block_id += len(sets)

    return store(
        map_batches(to_keyed_bytes(docs), build_blocks, _BLOCKS_SCHEMA),
        "shingle-blocks",
    )


def explode_blocks(blocks: DataFrame, *columns: str) -> DataFrame:
    """Explode blocks into one row per document, with ``row_id`` and the requested columns."""
    return blocks.selectExpr(f"inline(arrays_zip(row_id, {', '.join(columns)}))")


def _build_frequency_requests(blocks: DataFrame) -> DataFrame:
    """Range-partition each block's keys into buckets small enough to count in memory.

    Within a bucket, keys are truncated to their low 32 bits.
    """
    min_buckets = math.ceil(total(blocks, "n_keys") / _KEYS_PER_BUCKET)
    bucket_width = (
        _KEY_SPACE_SIZE // max(min_buckets, 4 * shuffle_partitions(blocks)) + 1
    )

    def partition_keys(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for block_id, key_deltas, counts in zip(*batch.columns):
                keys = decompress(key_deltas).cumsum()
                buckets = keys // bucket_width
                starts = np.flatnonzero(run_starts(buckets))
                offsets = np.append(starts, len(keys))
                packed_columns = (
                    to_binary_array(v.astype("<u4"), offsets)
                    for v in (keys, decompress(counts))
                )
                yield buckets[starts], np.full(
                    len(starts), block_id.as_py()
                ), *packed_columns

    return map_batches(
        blocks.select("block", "gaps", "counts"), partition_keys, _REQUESTS_SCHEMA
    )


def _count_bucket_keys(asked: pa.Table) -> pa.Table:
    """Count a bucket's keys as log-scale frequency levels: 0 for one set, plus 4 per doubling."""
    keys, offsets = from_binary_array(asked["keys"], "<u4")
    key_codes, _ = pd.factorize(keys)
    frequencies = np.bincount(key_codes, from_binary_array(asked["counts"], "<u4")[0])
    levels = np.rint(4 * np.log2(frequencies)).astype(np.uint8)[key_codes]
    shared_indices = np.flatnonzero(levels)
    response_columns = {
        "levels": to_binary_array(levels, offsets),
        "shared_keys": to_binary_array(
            keys[shared_indices], shared_indices.searchsorted(offsets)
        ),
    }
    return pa.table(
        {"bucket": asked["bucket"], "asker": asked["asker"]} | response_columns
    )


def _extract_block_prefixes(
    block: pa.Table, responses: pa.Table, percent: int
) -> pa.Table:
    responses = responses.sort_by("bucket")
    levels, _ = from_binary_array(responses["levels"], "u1")
    keys, offsets = from_binary_array(responses["shared_keys"], "<u4")
    shingles = np.repeat(responses["bucket"].to_numpy() << 32, np.diff(offsets)) + keys
    key_indices = np.flatnonzero(levels)
    frequency_order = np.lexsort([shingles, levels[key_indices]])
    key_indices, shingles = key_indices[frequency_order], shingles[frequency_order]

    counts = decompress(block["counts"][0])
    set_indices = decompress(block["owners"][0])[
        ranges(lengths_to_offsets(counts)[key_indices], counts[key_indices])
    ]
    set_order = set_indices.argsort(kind="stable")
    set_indices, shingles = (
        set_indices[set_order],
        np.repeat(shingles, counts[key_indices])[set_order],
    )

    # Shingles unique to a set sort first, so the shared keys account for all remaining shingles.
    remaining = np.bincount(set_indices).cumsum()[set_indices] - np.arange(
        len(set_indices)
    )
    set_ids, sizes = (
        block[name][0].values.to_numpy()[set_indices] for name in ("row_id", "size")
    )
    in_prefix = 100 * remaining >= percent * sizes
    return pa.table(
        [column[in_prefix] for column in (set_ids, sizes, shingles, remaining)],
        _PREFIX_COLUMNS,
    )


def shared_prefixes(blocks: DataFrame, percent: int) -> DataFrame:
    """Return each set's shared prefix shingles for a similarity threshold of ``percent``.

    Each ``shingle`` could be the first that the set has in common with a similar set. ``set_id`` is
    the set's row id and ``size`` its shingle count. ``remaining`` counts this shingle and all later
    ones, which gives an upper bound on the overlap.
    """
    responses = (
        _build_frequency_requests(blocks)
        .groupBy("bucket")
        .applyInArrow(_count_bucket_keys, _RESPONSES_SCHEMA)
    )
    grouped_blocks = blocks.select(
        "block", "row_id", "size", "counts", "owners"
    ).groupBy("block")
    return grouped_blocks.cogroup(responses.groupBy("asker")).applyInArrow(
        lambda block, block_responses: _extract_block_prefixes(
            block, block_responses, percent
        ),
        ", ".join(f"{name} bigint" for name in _PREFIX_COLUMNS),
    )
