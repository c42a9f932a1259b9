"""Exact substring deduplication across documents, using a compacted De Bruijn graph.

Each window of k words is an edge from its (k - 1)-word prefix to its (k - 1)-word suffix.

1. Filter by minimizer, the smallest hash among a window's sub-windows. Only runs of windows whose
   minimizer occurs in multiple documents enter the graph. Equal windows share a minimizer, so no
   repeats are missed. If all runs of a minimizer are identical, the graph cannot branch within
   them, and each becomes a single long edge.
2. Count the edges and drop those that occur once.
3. Join each node's incoming and outgoing edges to find the branch points, and compact the edges
   between them into paths.
4. Locate each path by its first edge, since the whole path occurs wherever that edge does. Reread
   the words at those coordinates and compare digests, so that an edge hash collision cannot cause
   a false removal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.errors import validate_integer
from shiftgauge.functions.sql import constant
from shiftgauge.llm.arrays import lengths_to_offsets, ranges, run_starts
from shiftgauge.llm.documents import (
    DOCUMENT_KEY_TYPE,
    join_annotations,
    to_keyed_bytes,
    unwrap_with_text,
)
from shiftgauge.llm.expressions import let, merge_spans
from shiftgauge.llm.tables import join_salted, store, store_result
from shiftgauge.llm.tasks import (
    Batches,
    Columns,
    task_id_offset,
    map_batches,
    text_chunks,
)
from shiftgauge.llm.words import VERBATIM, TokenizedTexts, combine_hashes, hash_windows
from shiftgauge.operators.frames import aggregate

_RUNS_TYPE = "array<struct<offset: int, n_edges: int, is_uniform: boolean>>"
_REGIONS_SCHEMA = f"region bigint, document {DOCUMENT_KEY_TYPE}, start int, text binary, runs {_RUNS_TYPE}"
_WORD_AND_SPACE = constant(r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+")


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _span_hashes(
    seeds: np.ndarray, seed_size: int, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash each span by combining the hashes of the ``seed_size``-word windows that cover it."""
    counts = -(-sizes // seed_size)
    offsets = np.minimum(
        seed_size * ranges(0, counts), np.repeat(sizes - seed_size, counts)
    )
    hashes = combine_hashes(
        offsets.view(np.uint64), seeds[np.repeat(starts, counts) + offsets]
    )
    return np.add.reduceat(hashes, lengths_to_offsets(counts)[:-1]).view(np.int64)


def _minimizer_runs(docs: DataFrame, window: int) -> DataFrame:
    """Return the word span and hash of each run of consecutive windows that share a minimizer."""
    seed_size = max(2 * window // 5, 1)

    def extract_runs(batches: Batches) -> Iterator[Columns]:
        for chunk, texts in text_chunks(batches):
            words = TokenizedTexts.split(texts, VERBATIM)
            row, positions = words.windows(window)
            seeds = hash_windows(words.hashes(), seed_size)
            minimizers = _sliding_minimum(seeds, window - seed_size + 1)[
                positions
            ].view(np.int64)
            first = np.flatnonzero(run_starts(minimizers) | run_starts(row))
            start = positions[first] - words.bounds[row[first]]
            sizes = np.diff(first, append=len(positions)) + window - 1
            hashes = _span_hashes(seeds, seed_size, positions[first], sizes)
            yield minimizers[first], hashes, chunk["document"].take(
                row[first]
            ), start, start + sizes

    schema = f"minimizer bigint, body bigint, document {DOCUMENT_KEY_TYPE}, start int, end int"
    return map_batches(
        to_keyed_bytes(docs).filter("document.doc_id IS NOT NULL"), extract_runs, schema
    )


def _find_candidate_runs(docs: DataFrame, window: int) -> DataFrame:
    """Find runs whose minimizer occurs in multiple documents.

    Returns one row per document, with ``start``, ``end`` and ``is_uniform`` arrays.
    """
    runs = store(_minimizer_runs(docs, window), "minimizers")
    minimizer_stats = aggregate(
        runs,
        ["minimizer"],
        weight="count(*)",
        is_uniform="min(body) = max(body)",
        is_shared="min(document.doc_id) < max(document.doc_id)",
    )
    shared = store(
        minimizer_stats.filter("is_shared").drop("is_shared"), "shared-minimizers"
    )
    candidates = join_salted(runs, shared, "minimizer", "document, start")
    runs_expr = "sort_array(collect_set(struct(start, end, is_uniform)))"
    runs_by_doc = aggregate(candidates, ["document"], runs=runs_expr)
    return runs_by_doc.select("document", "runs.start", "runs.end", "runs.is_uniform")


def _build_candidate_regions(docs: DataFrame, window: int) -> DataFrame:
    """Merge overlapping candidate runs into regions, with their words joined by single spaces.

    ``region`` is the global coordinate of the first word; later words are numbered consecutively.
    """

    def build_regions(batches: Batches) -> Iterator[Columns]:
        next_coordinate = task_id_offset()
        for chunk, texts in text_chunks(batches):
            row = np.repeat(np.arange(len(texts)), chunk["start"].value_lengths())
            start, end = (chunk[name].flatten().to_numpy() for name in ("start", "end"))
            first = np.flatnonzero(run_starts(row) | (start > np.roll(end, 1)))
            bounds = np.append(first, len(row))
            offset = start - np.repeat(start[first], np.diff(bounds))
            fields = offset, end - start - window + 1, chunk["is_uniform"].flatten()
            runs = pa.StructArray.from_arrays(
                fields, ["offset", "n_edges", "is_uniform"]
            )

            row, start, end = row[first], start[first], end[bounds[1:] - 1]
            words = list(map(bytes.split, texts))
            region_texts = [
                b" ".join(words[i][a:b]) for i, a, b in zip(row, start, end)
            ]
            *coordinates, next_coordinate = next_coordinate + lengths_to_offsets(
                end - start
            )
            runs = pa.ListArray.from_arrays(bounds, runs)
            yield coordinates, chunk["document"].take(row), start, region_texts, runs

    candidates = store_result(
        docs.sparkSession, lambda: _find_candidate_runs(docs, window), "suspects"
    )
    df = join_annotations(docs, candidates, "inner").selectExpr(
        *candidates.columns, "binary(text) AS text"
    )
    return map_batches(df, build_regions, _REGIONS_SCHEMA)


def _extract_edge_occurrences(regions: DataFrame, window: int) -> DataFrame:
    """Return each ``edge`` occurrence in the regions, with its length ``n_edges`` and successor.

    A region's last edge uses the region coordinate as a sentinel successor, which forces a branch.
    """

    def extract_edges(batches: Batches) -> Iterator[Columns]:
        for chunk, texts in text_chunks(batches):
            offset, n_edges, is_uniform = map(
                np.asarray, chunk["runs"].flatten().flatten()
            )
            edges_per_run = np.where(is_uniform, 1, n_edges)
            row = (
                np.arange(len(texts))
                .repeat(chunk["runs"].value_lengths())
                .repeat(edges_per_run)
            )
            offset = ranges(offset, edges_per_run)
            n_edges = np.repeat(n_edges // edges_per_run, edges_per_run)

            words = TokenizedTexts.split(texts, VERBATIM)
            edges = hash_windows(words.hashes(), window).view(np.int64)
            positions = words.bounds[row] + offset
            region = chunk["region"].to_numpy()[row]
            is_last = positions + n_edges + window > words.bounds[row + 1]
            successors = np.where(
                is_last, region, edges.take(positions + n_edges, mode="clip")
            )
            yield edges[positions], n_edges, successors, region, offset

    schema = "edge bigint, n_edges int, successor bigint, region bigint, offset int"
    return map_batches(regions.select("region", "text", "runs"), extract_edges, schema)


def _find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return each repeated edge with the coordinate and region of its first occurrence."""
    edges = aggregate(
        occurrences,
        ["edge"],
        n_edges="min(n_edges)",
        coverage="count(*)",
        source="min(region + offset)",
        home="min(region)",
        branches="min(successor) != max(successor)",
    )
    return edges.filter("coverage > 1")


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first ``edge`` and the length ``n_edges`` of each maximal non-branching path.

    A path continues through a node if all occurrences of the incoming edge have the same successor
    and the outgoing edge occurs nowhere else. Their sources are then adjacent, so the source
    coordinate can serve as the node's join key. This keeps the join one-to-one, no matter how many
    edges meet at a frequent phrase.
    """
    incoming = edges.selectExpr(
        "home",
        "source + n_edges AS node",
        "if(branches, 0, coverage) AS coverage",
        "1 AS arrives",
    )
    outgoing = edges.selectExpr("home", "source AS node", "coverage", "edge")
    joined = incoming.join(outgoing, ["home", "node", "coverage"], "full")
    junctions = joined.filter("arrives IS NULL OR edge IS NULL")
    window_spec = Window.partitionBy("home").orderBy("node", F.col("edge").isNotNull())
    with_lengths = junctions.withColumn(
        "n_edges", F.lead("node").over(window_spec) - F.col("node")
    )
    return with_lengths.filter("edge IS NOT NULL").selectExpr(
        "edge", "n_edges", "coverage AS weight"
    )


def _resolve_path_spans(
    regions: DataFrame, path_occurrences: DataFrame, window: int
) -> DataFrame:
    """Resolve each path occurrence to a document span and a digest of its words."""

    def resolve_spans(batches: Batches) -> Iterator[Columns]:
        for chunk, texts in text_chunks(batches):
            words = TokenizedTexts.split(texts, VERBATIM)
            rows = np.repeat(np.arange(len(texts)), chunk["visits"].value_lengths())
            offset, n_edges = (
                field.to_numpy() for field in chunk["visits"].flatten().flatten()
            )
            first = words.bounds[rows] + offset
            length = n_edges + window - 1
            byte_ranges = zip(
                words.starts[first].tolist(), words.ends[first + length - 1].tolist()
            )
            digests = [
                hashlib.sha256(words.content[a:b]).digest()[:16] for a, b in byte_ranges
            ]
            start = chunk["start"].to_numpy()[rows] + offset
            yield digests, chunk["document"].take(rows), start, start + length

    paths_by_region = aggregate(
        path_occurrences, ["region"], visits="collect_list(struct(offset, n_edges))"
    )
    schema = f"digest binary, document {DOCUMENT_KEY_TYPE}, start int, end int"
    regions_with_paths = regions.drop("runs").join(
        paths_by_region.hint("merge"), "region"
    )
    return map_batches(regions_with_paths, resolve_spans, schema)


def _find_verified_repeats(docs: DataFrame, window: int) -> DataFrame:
    validate_integer("window", window, 1)
    regions = store(_build_candidate_regions(docs, window), "regions")
    occurrences = _extract_edge_occurrences(regions, window)
    paths = store_result(
        docs.sparkSession,
        lambda: _compact_paths(store(_find_repeated_edges(occurrences), "edges")),
        "paths",
    )
    path_occurrences = join_salted(
        occurrences.drop("n_edges"), paths, "edge", "region, offset"
    )
    spans = store(_resolve_path_spans(regions, path_occurrences, window), "spans")
    sources = aggregate(
        spans, ["digest"], weight="count(*)", source_id="min(document.doc_id)"
    )
    verified = join_salted(
        spans, store(sources, "sources"), "digest", "document, start"
    )
    return verified.filter("source_id < document.doc_id").drop("digest", "weight")


def _merge_spans_by_document(spans: DataFrame) -> DataFrame:
    """Return one row per document, with its merged spans as ``starts`` and ``ends`` arrays."""
    spans_by_doc = aggregate(
        spans, ["document"], spans="collect_set(struct(start, end))"
    )
    merged = spans_by_doc.selectExpr("document", f"{merge_spans('spans')} AS united")
    return merged.select("document", "united.*")


def _compute_removal_spans(docs: DataFrame, window: int) -> DataFrame:
    return store_result(
        docs.sparkSession,
        lambda: _merge_spans_by_document(_find_verified_repeats(docs, window)),
        "removed",
    )


def find_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find spans where words ``start`` to ``end`` of ``doc_id`` also occur in ``source_id``.

    ``source_id`` is the smallest id containing those words and is always less than ``doc_id``. Each
    span has at least ``window`` words, and adjacent spans overlap where the graph branches. Spans
    from duplicate rows are returned once.
    """
    spans = store_result(
        docs.sparkSession,
        lambda: _find_verified_repeats(docs, window).distinct(),
        "repeats",
    )
    return spans.select("document.doc_id", "start", "end", "source_id")


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller ``doc_id``.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words
    joined by single spaces). Words are split on ASCII whitespace and compared verbatim.

    Windows are matched against the original input, and repeats within a single document are kept.
    Rows with the same id do not affect each other, and rows with a null id are excluded from
    matching. Null or empty text has no words, and empty input produces an empty result.
    """

    def remove_spans(batches: Batches) -> Iterator[Columns]:
        for chunk, texts in text_chunks(batches):
            n_words, n_removed, trimmed_texts = [], [], []
            spans = zip(chunk["starts"].to_pylist(), chunk["ends"].to_pylist())
            for words, (starts, ends) in zip(map(bytes.split, texts), spans):
                n_words.append(len(words))
                for start, end in zip(reversed(starts or ()), reversed(ends or ())):
                    del words[start:end]
                n_removed.append(n_words[-1] - len(words))
                trimmed_texts.append(b" ".join(words))
            yield chunk["doc_id"], n_words, n_removed, trimmed_texts

    annotated = join_annotations(docs, _compute_removal_spans(docs, window)).selectExpr(
        "document.doc_id", "binary(text) AS text", "starts", "ends"
    )
    schema = "doc_id bigint, n_words bigint, n_removed bigint, text binary"
    return map_batches(annotated, remove_spans, schema).withColumn(
        "text", F.col("text").cast("string")
    )


def trim_documents(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove the same words as ``remove_repeated_spans``, keeping all input rows and columns.

    Each word is removed with its trailing whitespace, so the remaining text keeps its line breaks.
    Text with nothing to remove, including null, is unchanged. Fully removed text becomes empty.
    """
    start = "coalesce(get(ends, at - 1), 0)"
    gap = f"slice(words, {start} + 1, stop - {start})"
    gaps = f"transform(array_append(starts, size(words)), (stop, at) -> {gap})"
    words = f"regexp_extract_all(text, {_WORD_AND_SPACE}, 0)"
    trimmed_text = let("words", words, f"array_join(flatten({gaps}), '')")
    annotated = join_annotations(docs, _compute_removal_spans(docs, window))
    return unwrap_with_text(annotated, f"if(starts IS NULL, text, {trimmed_text})")
