"""PII detection by bootstrapping from regex-matched seed entities.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. Each identifier-like
string is an instance, the words around it are its context patterns, and the two form a bipartite
graph. A pattern is trusted when most of its instances are known PII, and an instance is accepted
when it occurs in trusted patterns. Iterating propagates from "call me on +44 ..." to local numbers
after "call me on", and then to their other contexts. Only SQL runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.functions.sql import array_of, constant, double, struct_of
from shiftgauge.llm.documents import join_annotations, unwrap_with_text, wrap_documents
from shiftgauge.llm.entities import (
    CANDIDATE_PATTERN,
    SEED_PATTERNS,
    excerpt,
    find_spans,
    with_code_points,
)
from shiftgauge.llm.expressions import let, merge_spans
from shiftgauge.llm.tables import join_salted, store, store_result
from shiftgauge.operators.frames import aggregate, with_columns

DISCOVERED_KIND = "identifier"

_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting patterns and accepting instances.

    A pattern's confidence is the summed confidence of its accepted instances, divided by one plus
    its distinct instance count. It is trusted if it reaches ``min_pattern_confidence`` with at least
    ``min_support`` accepted instances. An instance's confidence is the probability that at least one
    of its trusted patterns is correct, using only the best on each side, and it is accepted at
    ``min_confidence`` or above. Iteration stops after ``passes`` passes, or when one accepts nothing.
    """

    passes: int = 3
    min_support: int = 3
    min_pattern_confidence: float = 0.6
    min_confidence: float = 0.7


def _context_patterns() -> str:
    """Build SQL for the one- and two-token contexts of ``span``, such as "me on <>" and "<> or"."""

    def tokenize(start: str, end: str) -> str:
        normalized = f"regexp_replace(lower({excerpt(start, end)}), '[0-9]+', '0')"
        return f"regexp_extract_all({normalized}, {constant(r'[\p{L}0]+|[^\p{L}0\s]+')}, 0)"

    last = "get(before, size(before) - 1)"
    second_last = "get(before, size(before) - 2)"
    patterns = [
        f"{last} || ' <>'",
        f"{second_last} || ' ' || {last} || ' <>'",
        "'<> ' || get(after, 0)",
        "'<> ' || get(after, 0) || ' ' || get(after, 1)",
    ]
    lexical_patterns = (
        f"filter({array_of(patterns)}, form -> form RLIKE {constant(r'\p{L}')})"
    )
    left_tokens = tokenize(f"greatest(span.start - {_CONTEXT_CHARS}, 0)", "span.start")
    right_tokens = tokenize("span.end", f"span.end + {_CONTEXT_CHARS}")
    return let("before", left_tokens, let("after", right_tokens, lexical_patterns))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return all seeds, and candidate identifiers that overlap no seed, with their ``patterns``.

    Each string is keyed by its hash, ``instance``, to keep the raw values out of the graph.
    """
    fields = {
        "start": "span.start",
        "end": "span.end",
        "is_seed": f"span.kind != '{DISCOVERED_KIND}'",
        "instance": "unhex(md5(span.value))",
        "patterns": _context_patterns(),
    }
    mention_structs = with_code_points(f"transform(spans, span -> {struct_of(fields)})")
    spans = find_spans({**SEED_PATTERNS, DISCOVERED_KIND: CANDIDATE_PATTERN})
    mentions_expr = let("spans", spans, f"if(size(spans) > 0, {mention_structs}, NULL)")
    mentions = (
        wrap_documents(docs)
        .selectExpr("document", f"inline({mentions_expr})")
        .distinct()
    )

    doc_window = Window.partitionBy("document")
    prev_seed_end = F.max(F.when(F.col("is_seed"), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    min_seed_start = F.min(F.when(F.col("is_seed"), F.col("start")))
    next_seed_start = min_seed_start.over(doc_window.orderBy(F.desc("start")))
    overlaps_seed = (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    flagged = mentions.withColumn("overlaps", overlaps_seed)
    return flagged.filter("is_seed OR overlaps IS NOT TRUE").drop("overlaps")


def _propagate_scores(
    edges: DataFrame, instances: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Propagate confidence once, from instances to patterns and back to unscored instances."""
    scored_edges = join_salted(edges, instances, "instance", "pattern")
    patterns = aggregate(
        scored_edges,
        ["pattern"],
        weight="count(*)",
        support="count(confidence)",
        trust="round(sum(confidence) / (count(*) + 1), 6)",
    )
    trusted_patterns = patterns.filter(f"support >= {config.min_support}").filter(
        f"trust >= {double(config.min_pattern_confidence)}"
    )
    trusted_edges = join_salted(
        edges, store(trusted_patterns, "patterns"), "pattern", "instance"
    )
    error_probs = (
        f"(1 - max(if({side}(pattern, '<>'), trust, 0)))"
        for side in ("startswith", "endswith")
    )
    scores = aggregate(
        trusted_edges, ["instance"], earned=f"round(1 - {' * '.join(error_probs)}, 6)"
    )
    accepted = scores.filter(f"earned >= {double(config.min_confidence)}")
    updated = instances.join(accepted, "instance", "left")
    return with_columns(updated, confidence="coalesce(confidence, earned)").drop(
        "earned"
    )


def score_instances(
    mentions: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Score each ``instance`` in materialized mentions; ``confidence`` is null unless accepted."""
    contexts = mentions.selectExpr("instance", "explode(patterns) AS pattern")
    edges = store(contexts.distinct(), "edges")
    initial_scores = aggregate(
        mentions,
        ["instance"],
        weight="count(*)",
        confidence="max(if(is_seed, 1D, NULL))",
    )
    instances = store(initial_scores, "instances")
    unscored_count = None
    for _ in range(config.passes):
        prev_count = unscored_count
        unscored_count = instances.filter("confidence IS NULL").count()
        if unscored_count in (0, prev_count):
            break
        instances = store(_propagate_scores(edges, instances, config), "instances")
    return instances


def _discover_identifier_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    mentions = store(find_mentions(docs), "mentions")
    accepted = score_instances(mentions, config).filter("confidence IS NOT NULL")
    matched = join_salted(
        mentions.filter("NOT is_seed"), accepted, "instance", "document"
    )
    spans = aggregate(
        matched, ["document"], spans="sort_array(collect_list(struct(start, end)))"
    )
    return spans.selectExpr("document", "spans.start AS starts", "spans.end AS ends")


def _add_pii_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Add ``spans``, recomputing seeds inline so only the few discovered spans need a join."""
    discovered = store_result(
        docs.sparkSession,
        lambda: _discover_identifier_spans(docs, config),
        "discoveries",
    )
    seed_struct = struct_of({name: f"seed.{name}" for name in ("kind", "start", "end")})
    identifier_struct = struct_of(
        {"kind": constant(DISCOVERED_KIND), "start": "lo", "end": "hi"}
    )
    seeds = f"transform({find_spans(SEED_PATTERNS)}, seed -> {seed_struct})"
    identifiers = (
        f"coalesce(zip_with(starts, ends, (lo, hi) -> {identifier_struct}), array())"
    )
    return with_columns(
        join_annotations(docs, discovered), spans=f"concat({seeds}, {identifiers})"
    )


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``: structs of ``kind``, ``start`` and ``end``.

    Spans are ordered by kind (email, ip, card, phone, then discovered identifiers) and start, with
    offsets in code points. Seeds of different kinds may overlap; discovered spans never do. Null or
    empty text has no spans. Duplicate texts get the same spans and do not increase pattern support,
    since each instance counts once. Confidence thresholds are inclusive.
    """
    return _add_pii_spans(docs, config).select("document.doc_id", "spans")


def redact(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Return all rows, replacing each merged ``find_personal_data`` span with ``placeholder``."""
    gap = excerpt("coalesce(get(hidden.ends, at - 1), 0)", "stop")
    gaps = f"transform(array_append(hidden.starts, length(text)), (stop, at) -> {gap})"
    masked = with_code_points(f"array_join({gaps}, {constant(placeholder)})")
    text = let(
        "hidden", merge_spans("spans"), f"if(size(hidden.starts) > 0, {masked}, text)"
    )
    return unwrap_with_text(_add_pii_spans(docs, config), text)
