"""Distributed n-gram counting and lookup over token blocks.

An n-gram of depth d is a token plus the d preceding tokens, identified by a 64-bit hash. There are
nearly as many n-grams as tokens, so they are not shuffled as individual rows. Hashes are
range-partitioned into buckets, and each block emits one packed row of distinct n-grams per bucket.
This limits skew: even the most frequent n-gram is shuffled only once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftgauge.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    run_starts,
)
from shiftgauge.llm.tables import shuffle_partitions, store
from shiftgauge.llm.tasks import Batches, Columns, arrow_schema, map_batches
from shiftgauge.llm.token_blocks import Tokens
from shiftgauge.llm.words import combine_hashes
from shiftgauge.operators.frames import with_columns, union_all

# Approximate maximum number of tokens per bucket. The bucket count scales with corpus size.
_BUCKET_TOKENS = 2**20

# Hashing makes many passes over the tokens, so use chunks that fit in the CPU cache.
_HASH_CHUNK_SIZE = 2**13

_COUNTS_SCHEMA = "holder bigint, depth int, gram bigint, count bigint"
_FREQUENT_NGRAMS_SCHEMA = (
    "depth int, gram bigint, count bigint, context bigint, parent_gram bigint"
)
_LOOKUP_RESULTS_SCHEMA = (
    "asker bigint, depth int, kind int, slots binary, values binary"
)


def _bucket_shift(blocks: DataFrame, n_tokens: int) -> int:
    """Return the number of bits to right-shift a hash by to get its bucket id."""
    n_buckets = max(shuffle_partitions(blocks), n_tokens // _BUCKET_TOKENS)
    return 64 - n_buckets.bit_length()


def _hash_ngrams(tokens: Tokens, depth: int) -> np.ndarray:
    """Hash the n-gram ending at each token. Hashes are invalid where the context is too short."""
    hashes = np.pad(tokens.hashes(), (depth, 0), "wrap")
    for start in range(0, len(tokens.slots) if depth else 0, _HASH_CHUNK_SIZE):
        ngrams = chunk = hashes[start : start + _HASH_CHUNK_SIZE + depth]
        for length in range(1, depth + 1):
            ngrams = combine_hashes(ngrams[:-1], chunk[length:])
        chunk[: len(ngrams)] = ngrams
    return hashes[: len(tokens.slots)].view(np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort an array of 64-bit hashes, and the sorted hashes.

    Sorting values is several times faster than argsort, so each index is packed into the low bits
    of its hash. A stable sort then reorders the few hashes that differ only in those bits.
    """
    index_mask = 2 ** len(hashes).bit_length() - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= index_mask
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] >= sorted_hashes[:-1]).all():
        return order, sorted_hashes
    fixup_order = sorted_hashes.argsort(kind="stable")
    return order[fixup_order], sorted_hashes[fixup_order]


def _match_hashes(
    keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the hashes found in the distinct ``keys``, and of the matching keys.

    Most hashes have no match, and a Bloom filter rejects nearly all of those before the exact lookup.
    """
    hash_mask = 2 ** (len(keys).bit_length() + 3) - 1
    bloom_filter = np.zeros(hash_mask + 1, bool)
    bloom_filter[keys & hash_mask] = True
    candidate_indices = np.flatnonzero(bloom_filter[hashes & hash_mask])
    key_indices = pd.Index(keys).get_indexer(hashes[candidate_indices])
    return candidate_indices[key_indices >= 0], key_indices[key_indices >= 0]


def _bucket_ngrams(
    blocks: DataFrame, depth: int, shift: int, training_only: bool
) -> DataFrame:
    """Partition each block's sorted distinct n-grams into buckets.

    ``first`` is the bucket's start offset in that sorted array. With ``training_only``, the output
    also includes the n-gram ``counts``.
    """

    def partition_ngrams(batches: Batches) -> Iterator[Columns]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            tokens = Tokens.of(block, training_only)
            ngrams = _hash_ngrams(tokens, depth)[tokens.context_lengths() >= depth]
            ngrams.sort()
            is_run_start = run_starts(ngrams)
            ngrams = ngrams[is_run_start]
            bucket_starts = np.flatnonzero(run_starts(ngrams >> shift))
            offsets = np.append(bucket_starts, len(ngrams))
            packed_columns = [to_binary_array(ngrams, offsets)]
            if training_only:
                counts = np.diff(np.flatnonzero(np.append(is_run_start, True)))
                packed_columns.append(to_binary_array(counts.astype("<i4"), offsets))
            block_ids = np.full(len(bucket_starts), block["block"][0].as_py())
            yield block_ids, ngrams[
                bucket_starts
            ] >> shift, bucket_starts, *packed_columns

    schema = "block bigint, bucket bigint, first bigint, grams binary"
    schema += ", counts binary" if training_only else ""
    return map_batches(blocks.drop("doc_ids", "counts"), partition_ngrams, schema)


def _count_ngrams(
    blocks: DataFrame, depth: int, shift: int, min_count: int
) -> DataFrame:
    """Return the frequent n-grams at ``depth``, each with its count and one block containing it."""
    output_schema = arrow_schema(_COUNTS_SCHEMA)

    def count_bucket_ngrams(bucket: pa.Table) -> pa.Table:
        ngrams, offsets = from_binary_array(bucket["grams"], "<i8")
        order, sorted_ngrams = sort_hashes(ngrams)
        run_offsets = np.flatnonzero(np.append(run_starts(sorted_ngrams), True))
        counts = np.diff(
            lengths_to_offsets(from_binary_array(bucket["counts"], "<i4")[0][order])[
                run_offsets
            ]
        )
        frequent_indices = np.flatnonzero(counts >= min_count)
        starts = run_offsets[frequent_indices]
        counts = counts[frequent_indices]
        # Select the source block by hash to balance the load across blocks.
        selected_indices = order[
            starts
            + sorted_ngrams[starts] % (run_offsets[frequent_indices + 1] - starts)
        ]
        block_ids = bucket["block"].to_numpy()[
            offsets.searchsorted(selected_indices, "right") - 1
        ]
        return pa.table(
            [
                block_ids,
                np.full(len(selected_indices), depth),
                ngrams[selected_indices],
                counts,
            ],
            schema=output_schema,
        )

    bucketed_ngrams = _bucket_ngrams(blocks, depth, shift, training_only=True).drop(
        "first"
    )
    return store(
        bucketed_ngrams.groupBy("bucket").applyInArrow(
            count_bucket_ngrams, _COUNTS_SCHEMA
        ),
        "counted",
    )


def find_frequent_ngrams(
    blocks: DataFrame, n_train_tokens: int, min_count: int, max_depth: int
) -> DataFrame:
    """Return every n-gram with at least ``min_count`` training occurrences and its exact ``count``.

    ``context`` is the n-gram without its last word, and ``parent_gram`` is the n-gram without its
    first. Both are computed from a source block after counting, so they are never shuffled for
    rare n-grams.
    """
    output_schema = arrow_schema(_FREQUENT_NGRAMS_SCHEMA)

    def add_context_and_parent(block: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        tokens = Tokens.of(block, training_only=True)
        depths = ngram_counts["depth"].to_numpy()
        ngrams = ngram_counts["gram"].to_numpy()
        contexts = np.zeros_like(ngrams)
        parents = np.zeros_like(ngrams)
        for depth in np.unique(depths):
            row_indices = np.flatnonzero(depths == depth)
            positions, key_indices = _match_hashes(
                ngrams[row_indices], _hash_ngrams(tokens, depth)
            )
            row_indices = row_indices[key_indices]
            lower_order_ngrams = _hash_ngrams(tokens, depth - 1)
            contexts[row_indices], parents[row_indices] = (
                lower_order_ngrams[positions - 1],
                lower_order_ngrams[positions],
            )
        return pa.table(
            [depths, ngrams, ngram_counts["count"], contexts, parents],
            schema=output_schema,
        )

    train_blocks = blocks.where("train_tokens > 0").drop("doc_ids", "counts")
    shift = _bucket_shift(blocks, n_train_tokens)
    counts_by_depth = [
        _count_ngrams(train_blocks, depth, shift, min_count)
        for depth in range(1, max_depth + 1)
    ]
    cogrouped = train_blocks.groupBy("block").cogroup(
        union_all(counts_by_depth).groupBy("holder")
    )
    return cogrouped.applyInArrow(add_context_and_parent, _FREQUENT_NGRAMS_SCHEMA)


def lookup_ngrams(
    blocks: DataFrame, depth: int, lookup_table: DataFrame, n_tokens: int
) -> DataFrame:
    """Join each block's n-grams at ``depth`` to a table with one ``value`` per ``gram`` and ``kind``.

    ``n_tokens`` is the token count of the blocks or of the lookup table's corpus, whichever is
    larger. Results are materialized as packed rows keyed by the requesting block (``asker``); use
    ``token_values`` to unpack them.
    """
    output_schema = arrow_schema(_LOOKUP_RESULTS_SCHEMA)

    def lookup_bucket(requests: pa.Table, entries: pa.Table) -> pa.Table:
        ngrams, offsets = from_binary_array(requests["grams"], "<i8")
        slot_offsets = requests["first"].to_numpy() - offsets[:-1]
        kinds, keys, values = (
            entries[name].to_numpy() for name in ("kind", "gram", "value")
        )
        results = [output_schema.empty_table()]
        for kind in np.unique(kinds):
            match_indices, key_indices = _match_hashes(keys[kinds == kind], ngrams)
            result_offsets = match_indices.searchsorted(offsets)
            slots = match_indices + np.repeat(slot_offsets, np.diff(result_offsets))
            columns = [
                requests["block"],
                np.full(len(requests), depth),
                np.full(len(requests), kind),
                to_binary_array(slots.astype("<i4"), result_offsets),
                to_binary_array(values[kinds == kind][key_indices], result_offsets),
            ]
            results.append(
                pa.table(columns, schema=output_schema).filter(
                    np.diff(result_offsets) > 0
                )
            )
        return pa.concat_tables(results).combine_chunks()

    shift = _bucket_shift(blocks, n_tokens)
    grouped_requests = _bucket_ngrams(
        blocks, depth, shift, training_only=False
    ).groupBy("bucket")
    grouped_entries = with_columns(
        lookup_table, home=f"shiftright(gram, {shift})"
    ).groupBy("home")
    return store(
        grouped_requests.cogroup(grouped_entries).applyInArrow(
            lookup_bucket, _LOOKUP_RESULTS_SCHEMA
        ),
        "answers",
    )


def _dense_ranks(ngrams: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each n-gram hash."""
    order, sorted_ngrams = sort_hashes(ngrams)
    ranks = np.empty(len(ngrams), np.int32)
    ranks[order] = run_starts(sorted_ngrams).cumsum(dtype=np.int32) - 1
    return ranks


def token_values(
    tokens: Tokens, lookup_results: pa.Table, depth: int, n_kinds: int
) -> np.ndarray:
    """Return, per kind, the value of the n-gram ending at each token in a block, or NaN if missing."""
    has_context = tokens.context_lengths() >= depth
    if depth:
        slots = _dense_ranks(_hash_ngrams(tokens, depth)[has_context])
    else:
        slots = _dense_ranks(tokens.words.view(np.int64))[tokens.slots]
    n_distinct = slots.max(initial=-1) + 1
    depth_results = lookup_results.filter(lookup_results["depth"].to_numpy() == depth)
    result_slots, offsets = from_binary_array(depth_results["slots"], "<i4")
    result_kinds = np.repeat(depth_results["kind"].to_numpy(), np.diff(offsets))
    values_by_slot = np.full((n_kinds, n_distinct + 1), np.nan)
    values_by_slot[result_kinds, result_slots] = from_binary_array(
        depth_results["values"], "<f8"
    )[0]
    slot_by_token = np.full(len(tokens.slots), n_distinct, np.int32)
    slot_by_token[has_context] = slots
    return values_by_slot.take(slot_by_token, axis=1)
