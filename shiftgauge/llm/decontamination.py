"""Detect benchmark contamination in a corpus using a positional inverted index.

The index is partitioned by document into bounded-size segments, each with its own posting lists.
Building it requires no shuffle, and high-frequency words do not cause task skew.
Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.errors import validate_integer
from shiftgauge.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    ranges,
    slices,
)
from shiftgauge.llm.documents import (
    DOCUMENT_KEY_TYPE,
    TEXT_BYTES,
    join_annotations,
    to_keyed_bytes,
)
from shiftgauge.llm.expressions import covered_length
from shiftgauge.llm.postings import Phrases, PostingLists
from shiftgauge.llm.tables import store, store_result, total
from shiftgauge.llm.tasks import (
    Batches,
    Columns,
    arrow_schema,
    task_id_offset,
    map_batches,
    release_memory,
    ship_library,
    text_chunks,
)
from shiftgauge.llm.words import ALPHANUMERIC, TokenizedTexts
from shiftgauge.operators.frames import aggregate, with_columns, union_all

_INDEX_SCHEMA = f"""
    segment bigint, term binary, positions binary, slot int, document {DOCUMENT_KEY_TYPE}, n_words int
"""
_MATCHES_SCHEMA = """
    segment bigint, slot int, doc_id bigint, item_id string, start int, end int, is_exact boolean
"""
_SPLIT_BYTES = 2**20

# Number of leading bits of a word's hash used to index into the Bloom filter.
_BLOOM_HASH_BITS = 22


def _bloom_indices(words: TokenizedTexts) -> np.ndarray:
    return (words.hashes() >> (64 - _BLOOM_HASH_BITS)).view(np.int64)


def _build_bloom_filter(benchmark: DataFrame) -> np.ndarray:
    """Build a fixed-size, single-hash Bloom filter over the benchmark's words."""

    def hash_words(batches: Batches) -> Iterator[Columns]:
        for _, texts in text_chunks(batches):
            yield [np.unique(_bloom_indices(TokenizedTexts.split(texts, ALPHANUMERIC)))]

    indices = map_batches(
        benchmark.selectExpr(f"{TEXT_BYTES} AS text"), hash_words, "place int"
    )
    bloom_filter = np.zeros(2**_BLOOM_HASH_BITS, bool)
    bloom_filter[indices.distinct().toArrow()["place"].to_numpy()] = True
    return bloom_filter


def _build_postings(
    texts: list[bytes], bloom_filter: np.ndarray | None
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the distinct terms passing the filter, their posting lists and per-text word counts."""
    # Tokenization uses many times its input size in memory, so process small chunks.
    terms, masks, word_counts = [], [], []
    for text_slice in slices(np.fromiter(map(len, texts), np.int64), _SPLIT_BYTES):
        words = TokenizedTexts.split(texts[text_slice], ALPHANUMERIC)
        mask = (
            np.ones(len(words.starts), bool)
            if bloom_filter is None
            else bloom_filter[_bloom_indices(words)]
        )
        terms.append(words.terms().filter(mask))
        masks.append(mask)
        word_counts.append(words.counts)
    terms = pa.concat_arrays(terms).dictionary_encode()
    term_ids = terms.indices.to_numpy()
    postings = np.left_shift(term_ids, 32, dtype=np.int64)
    postings |= np.flatnonzero(np.concatenate(masks))
    postings.sort()
    posting_lists = to_binary_array(
        postings.astype("<u4"), lengths_to_offsets(np.bincount(term_ids))
    )
    return terms.dictionary, posting_lists, np.concatenate(word_counts)


def build_index(
    docs: DataFrame,
    segment_bytes: int = 8 * 2**20,
    for_benchmark: DataFrame | None = None,
) -> DataFrame:
    """Build an inverted index over all documents, to be written once and searched repeatedly.

    Each segment has two row types. Rows with a ``term`` hold its ascending ``positions`` in the
    segment as 32-bit integers. Rows with a ``slot`` list the segment's documents in order.

    If ``for_benchmark`` is set, the index is only valid for that benchmark. It still covers every
    row and returns the same matches, but omits posting lists that the search would never read.
    """
    validate_integer("segment_bytes", segment_bytes, 1)
    bloom_filter = None if for_benchmark is None else _build_bloom_filter(for_benchmark)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def build_segments(batches: Batches) -> Iterator[Columns]:
        chunks = text_chunks(batches, segment_bytes)
        for segment_id, (chunk, texts) in enumerate(chunks, task_id_offset()):
            terms, posting_lists, n_words = _build_postings(
                texts, broadcast_filter.value
            )
            nulls = pa.nulls(len(posting_lists))
            yield np.full(
                len(posting_lists), segment_id
            ), terms, posting_lists, nulls, nulls, nulls
            nulls = pa.nulls(len(texts))
            slots = np.arange(len(texts))
            doc_columns = slots, chunk["document"], n_words
            yield np.full(len(texts), segment_id), nulls, nulls, *doc_columns

    return map_batches(to_keyed_bytes(docs), build_segments, _INDEX_SCHEMA)


def _search_segment(
    segment: pa.Table, phrases: Phrases, item_ids: pa.Array, slop: int
) -> Iterator[Columns]:
    term_rows = segment.filter(segment["number"].is_valid()).sort_by("number")
    doc_rows = segment.filter(segment["slot"].is_valid()).sort_by("slot")
    positions, offsets = from_binary_array(term_rows["positions"], "<u4")
    postings = PostingLists(
        term_rows["number"].to_numpy(), positions, offsets, len(phrases.terms)
    )
    doc_offsets = lengths_to_offsets(doc_rows["n_words"].to_numpy())
    doc_ids = doc_rows["doc_id"].combine_chunks()

    for window, start, end in postings.search(phrases, slop):
        slot = doc_offsets.searchsorted(start, "right") - 1
        is_exact = end - start == phrases.lengths(window)
        first_item = phrases.item_bounds[window]
        in_one_document = end <= doc_offsets[slot + 1]
        n_items = (phrases.item_bounds[window + 1] - first_item) * in_one_document
        match_indices = np.repeat(np.arange(len(window)), n_items)
        slot = slot[match_indices]
        yield (
            np.full(len(match_indices), segment["segment"][0].as_py()),
            slot,
            doc_ids.take(slot),
            item_ids.take(phrases.items[ranges(first_item, n_items)]),
            start[match_indices] - doc_offsets[slot],
            end[match_indices] - doc_offsets[slot],
            is_exact[match_indices],
        )


def _search_block(
    index: DataFrame, items: pa.Table, window: int, slop: int
) -> DataFrame:
    """Search for one block of benchmark items, shuffling only the posting lists for its terms."""
    spark = index.sparkSession
    phrases = Phrases.of(items["text"].to_pylist(), window)
    broadcast_queries = spark.sparkContext.broadcast(
        (phrases, items["item_id"].combine_chunks())
    )
    term_ids = np.arange(len(phrases.terms), dtype=np.int32)
    terms = spark.createDataFrame(pa.table({"term": phrases.terms, "number": term_ids}))
    output_schema = arrow_schema(_MATCHES_SCHEMA)

    def search(segment_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _search_segment(
            pa.Table.from_batches(segment_batches), *broadcast_queries.value, slop
        ):
            yield pa.record_batch(list(columns), schema=output_schema)
        release_memory()

    return (
        index.join(F.broadcast(terms), "term", "left")
        .filter("number IS NOT NULL OR slot IS NOT NULL")
        .select("segment", "number", "positions", "slot", "document.doc_id", "n_words")
        .groupBy("segment")
        .applyInArrow(search, _MATCHES_SCHEMA)
    )


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 2,
    block_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Search a materialized index for windows from a benchmark with ``item_id`` and ``text``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Returns
    one row per match with ``doc_id``, ``item_id`` as a string, and ``start`` and ``end`` word
    offsets. A match is either exact (``is_exact``) or has up to ``slop`` intervening words. Items
    are deduplicated, and those without words match nothing. The entire benchmark is searched in
    blocks of about ``block_bytes``, which limits how much is collected and broadcast at a time.
    """
    validate_integer("window", window, 1)
    validate_integer("slop", slop, 0)
    ship_library(index.sparkSession)
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", f"{TEXT_BYTES} AS text"
    ).distinct()
    n_blocks = max(math.ceil(total(items, "length(text) + 16") / block_bytes), 1)
    block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    return union_all(
        store(
            _search_block(index, items.filter(block_id == i).toArrow(), window, slop),
            "matches",
        )
        for i in range(n_blocks)
    )


def _aggregate_matches_by_document(
    docs: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    """Aggregate matches per document, searching each distinct item text once and rejoining its ids."""
    items = benchmark.selectExpr("string(item_id) AS owner", f"{TEXT_BYTES} AS text")
    items = with_columns(items, item_id="sha2(text, 256)")
    index = store(build_index(docs, for_benchmark=benchmark), "index")
    matches = find_matches(index, items, window, slop)
    doc_keys = ["segment", "slot"]
    spans = aggregate(
        matches,
        doc_keys,
        exact="collect_set(struct(start, end)) FILTER (WHERE is_exact)",
        near="collect_set(struct(start, end))",
    )
    coverage = spans.selectExpr(
        *doc_keys,
        f"{covered_length('exact')} AS n_hit",
        f"{covered_length('near')} AS n_near",
    )
    exact_matches = matches.filter("is_exact").select(*doc_keys, "item_id").distinct()
    matched_items = exact_matches.join(
        items.select("item_id", "owner").distinct(), "item_id"
    )
    item_ids_by_doc = aggregate(
        matched_items, doc_keys, item_ids="sort_array(collect_set(owner))"
    )
    # Id arrays can far exceed the planner's size estimate, so use sort-merge joins, not broadcasts.
    coverage = coverage.join(item_ids_by_doc.hint("merge"), doc_keys, "left")
    doc_stats = index.filter("slot IS NOT NULL").join(
        coverage.hint("merge"), doc_keys, "left"
    )
    return doc_stats.selectExpr(
        "document",
        "bigint(n_words) AS n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(n_near, 0) AS n_near",
        "coalesce(item_ids, array()) AS item_ids",
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Index the documents and measure each row's overlap with the benchmark.

    Of a row's ``n_words``, ``n_hit`` are covered by exact matches and ``n_near`` by exact or
    proximity matches. ``item_ids`` lists the exactly matched items, sorted as strings; items with
    a null id count toward coverage but are not listed. Null text has no words, and an empty
    benchmark matches nothing. Rows with a duplicate or null ``doc_id`` are measured independently.
    """
    doc_stats = store_result(
        docs.sparkSession,
        lambda: _aggregate_matches_by_document(docs, benchmark, window, slop),
        "contamination",
    )
    return doc_stats.select("document.doc_id", "n_words", "n_hit", "n_near", "item_ids")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows containing an exact match of any benchmark window, leaving the rest unchanged."""

    def find_contaminated_keys() -> DataFrame:
        contaminated = _aggregate_matches_by_document(
            docs, benchmark, window, slop=0
        ).filter("n_hit > 0")
        return contaminated.select("document").distinct()

    contaminated_keys = store_result(
        docs.sparkSession, find_contaminated_keys, "contaminated"
    )
    return join_annotations(docs, contaminated_keys, "left_anti").select("original.*")
