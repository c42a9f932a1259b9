"""Run a corpus operator on an input table and write the result to a new directory."""

from __future__ import annotations

import argparse
import sys
from argparse import Namespace
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.llm import warc
from shiftgauge.llm.decontamination import drop_contaminated
from shiftgauge.llm.jaccard import drop_near_duplicates
from shiftgauge.llm.jaccard_tiles import Similarity
from shiftgauge.llm.line_quality import clean_documents
from shiftgauge.llm.packing import pack as pack_documents
from shiftgauge.llm.personal_data import redact
from shiftgauge.llm.substrings import trim_documents
from shiftgauge.llm.suffix_tree import fit_tree, score_documents
from shiftgauge.llm.token_blocks import tokenize
from shiftgauge.llm.token_files import write_token_files
from shiftgauge.llm.tokens import Encoder
from shiftgauge.llm.url_rules import classify_urls, mine_rules
from shiftgauge.session import build_session, local_session
from shiftgauge.sources import files

_OPTIONS: dict[str, dict[str, Any]] = {
    "input": {
        "required": True,
        "help": "the Parquet table to read, or the archives to salvage",
    },
    "output": {"required": True, "help": "the new folder to write"},
    "shingle-words": {
        "type": int,
        "default": Similarity.words,
        "help": "words per shingle",
    },
    "percent": {
        "type": int,
        "default": Similarity.percent,
        "help": "the least Jaccard index",
    },
    "passage-words": {
        "type": int,
        "default": 50,
        "help": "the shortest repeat to remove",
    },
    "benchmark": {"required": True, "help": "a Parquet table of item_id and text"},
    "window": {
        "type": int,
        "default": 10,
        "help": "consecutive words that make a match",
    },
    "labels": {
        "required": True,
        "help": "a Parquet table of url and verdict, allow or block",
    },
    "training": {"required": True, "help": "the documents to learn from"},
    "tokenizer": {"required": True, "help": "a JSON file of the tokenizers library"},
    "end-id": {"type": int, "default": 0, "help": "the id that follows each document"},
    "capacity": {"type": int, "default": 1024, "help": "tokens per sequence"},
}


def clean(spark: SparkSession, given: Namespace) -> DataFrame:
    """Remove low-quality lines and drop documents that lose too much content as a result."""
    return clean_documents(spark.read.parquet(given.input))


def dedupe(spark: SparkSession, given: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    config = Similarity(given.shingle_words, given.percent)
    return drop_near_duplicates(spark.read.parquet(given.input), config)


def trim(spark: SparkSession, given: Namespace) -> DataFrame:
    """Remove passages that also appear in a document with a lower ID."""
    return trim_documents(spark.read.parquet(given.input), given.passage_words)


def decontaminate(spark: SparkSession, given: Namespace) -> DataFrame:
    """Remove documents that contain a benchmark passage."""
    docs, benchmark = map(spark.read.parquet, (given.input, given.benchmark))
    return drop_contaminated(docs, benchmark, given.window)


def mask(spark: SparkSession, given: Namespace) -> DataFrame:
    """Replace personal data (PII) with a placeholder."""
    return redact(spark.read.parquet(given.input))


def urls(spark: SparkSession, given: Namespace) -> DataFrame:
    """Allow or block each page using rules mined from labelled URLs."""
    rules = mine_rules(spark.read.parquet(given.labels))
    return classify_urls(spark.read.parquet(given.input), (), rules)


def score(spark: SparkSession, given: Namespace) -> DataFrame:
    """Score each document's probability under a suffix tree fitted on a training corpus."""
    tree = fit_tree(tokenize(spark.read.parquet(given.training)))
    return score_documents(tokenize(spark.read.parquet(given.input)), tree)


def pack(spark: SparkSession, given: Namespace) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    encoder = Encoder.load(spark, given.tokenizer, given.end_id)
    return pack_documents(spark.read.parquet(given.input), encoder, given.capacity)


def encode(spark: SparkSession, given: Namespace) -> None:
    """Tokenize documents into compact binary files with random access."""
    encoder = Encoder.load(spark, given.tokenizer, given.end_id)
    write_token_files(spark.read.parquet(given.input), encoder, given.output)


def archive(spark: SparkSession, given: Namespace) -> None:
    """Write pages to WARC files with deduplicated payloads."""
    warc.write_archives(spark.read.parquet(given.input), given.output)


def salvage(spark: SparkSession, given: Namespace) -> DataFrame:
    """List the valid records in WARC files and the corrupt byte ranges between them."""
    return warc.read_archives(spark, given.input)


_COMMANDS = {
    clean: (),
    dedupe: ("shingle-words", "percent"),
    trim: ("passage-words",),
    decontaminate: ("benchmark", "window"),
    mask: (),
    urls: ("labels",),
    score: ("training",),
    pack: ("tokenizer", "end-id", "capacity"),
    encode: ("tokenizer", "end-id"),
    archive: (),
    salvage: (),
}


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = argparse.ArgumentParser(prog="shiftgauge.llm", description=__doc__)
    parser.add_argument(
        "--local", metavar="MEMORY", help="run on this machine alone, as in 8g"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("input", "output", *options):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On invalid data or settings, print one line to stderr and return 1."""
    given = _parse_args(argv)
    spark = local_session(given.local) if given.local else build_session()
    try:
        if files.exists(spark, given.output):
            raise ValueError(f"{given.output} exists; choose a new destination")
        if (result := given.run(spark, given)) is not None:
            result.write.parquet(given.output)
    except ValueError as error:
        print(f"shiftgauge.llm: {error}", file=sys.stderr)
        return 1
    return 0
