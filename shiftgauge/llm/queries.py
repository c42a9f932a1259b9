"""Predefined corpus jobs that read a data directory and return a compact summary of every row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.llm import (
    decontamination,
    jaccard,
    line_quality,
    packing,
    personal_data,
    substrings,
    suffix_tree,
    token_blocks,
    token_files,
    url_rules,
    warc,
)
from shiftgauge.llm.entities import SEED_PATTERNS
from shiftgauge.llm.jaccard_tiles import Similarity
from shiftgauge.llm.tokens import Encoder
from shiftgauge.llm.url_rules import ALLOW, BLOCK, HostListEntry
from shiftgauge.sources.scratch import scratch_path
from shiftgauge.sources.tables import read_table

URL_LIST = (
    HostListEntry(ALLOW, "com", "/"),
    HostListEntry(BLOCK, "example.com", "/en/"),
    HostListEntry(ALLOW, "www.example.com", "/en/"),
    HostListEntry(BLOCK, "net", "/es/"),
    HostListEntry(BLOCK, "net", "/fr/"),
)


def default_encoder(spark: SparkSession, tokenizer_dir: str | None = None) -> Encoder:
    """Load the byte-level BPE tokenizer, by default from ``$TOKENIZER_DIR``, with end token id 0."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Encoder.load(spark, f"{directory}/byte_bpe_50k.json", end_id=0)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences and return the location of each piece."""
    docs = read_table(spark, data_dir, "documents")
    sequences = packing.pack(docs, default_encoder(spark, tokenizer_dir), capacity=1024)
    return packing.explode_pieces(sequences).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes after line filtering."""
    return line_quality.assess_quality(read_table(spark, data_dir, "documents")).drop(
        "clean_text"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts and spans, as ``kind:start:end`` in code points.

    ``base_sha256`` hashes only the regex-matched seed spans, excluding discovered identifiers.
    """

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    seeds = f"filter(spans, s -> s.kind != '{personal_data.DISCOVERED_KIND}')"
    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{k}'))) AS n_{k}"
            for k in SEED_PATTERNS
        ),
        f"sha2({format_spans(seeds)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Pages matched by ``URL_LIST`` serve as labelled data for mining rules that classify the rest.
    """
    pages = read_table(spark, data_dir, "pages")
    labelled = url_rules.classify_urls(pages, URL_LIST).filter("rule IS NOT NULL")
    return url_rules.classify_urls(
        pages, URL_LIST, url_rules.mine_rules(labelled)
    ).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from the benchmark."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "n_near",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document, and hash the remaining text."""
    deduped = substrings.remove_repeated_spans(
        read_table(spark, data_dir, "documents"), 50
    )
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read them back and summarize each document."""
    output_path = output_dir or scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, default_encoder(spark, tokenizer_dir), output_path
    )
    reloaded = token_files.read_token_files(spark, output_path)
    return reloaded.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def stored_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files with deduplicated payloads, then read back their metadata."""
    output_path = output_dir or scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_path)
    return warc.extract_pages(warc.read_archives(spark, output_path)).drop(
        "url", "payload"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a suffix tree language model on a 90% training split and score all documents."""
    held_out = F.expr("crc32(binary(string(doc_id))) % 10 = 0")
    blocks = token_blocks.tokenize(read_table(spark, data_dir, "documents"), held_out)
    return suffix_tree.score_documents(blocks, suffix_tree.fit_tree(blocks))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.group_near_duplicates(docs, Similarity(words=4, percent=85))
