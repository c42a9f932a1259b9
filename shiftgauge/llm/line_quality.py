"""Line-level quality filtering: remove non-prose lines, then accept or reject each document.

All logic is row-level SQL, so the job runs as a single scan without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shiftgauge.functions.sql import any_of, case_when, constant, double, struct_of
from shiftgauge.llm.documents import unwrap_with_text, wrap_documents
from shiftgauge.llm.expressions import array_sum, let
from shiftgauge.operators.frames import with_columns, filter_without_pushdown

_WORD = constant(r"[^\x20\x09-\x0D]+")
_SYMBOL = "[#*$%&|<>]"
_SENTENCE_END = constant(r"""[.!?…](?![^\s"'”’»)\]])|[。！？؟।]""")
_MENU_SEPARATOR = constant(" [|>»›•·/] ")

# Lowercase phrases that identify a short line as site navigation.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "next page",
    "previous page",
    "read more",
    "skip to content",
    "skip to main content",
    "toggle navigation",
)

# Lowercase phrases that identify a short line as a legal notice or other boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    A line is *navigation* if separators such as ``|`` split it into three or more items averaging
    at most ``menu_item_chars``, or if it is at most twice that length and contains a navigation
    phrase. It is *boilerplate* if it has at most ``notice_chars`` and contains a boilerplate phrase.
    It fails on *punctuation* if it has no sentence terminator, or if symbols and runs of ``!`` or
    ``?`` exceed ``max_noise_share`` of its length. Duplicates of earlier lines are also removed.

    A document is rejected if it has fewer than ``min_words``, if more than ``max_repeat_percent``
    of its words are in repeated n-grams of ``repeat_window`` words, or if removed lines account for
    more than ``max_lost_share`` of the characters in its non-blank lines.
    """

    menu_item_chars: int = 30
    notice_chars: int = 200
    max_noise_share: float = 0.1
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_lost_share: float = 0.4


def _count(text: str, ascii_pattern: str) -> str:
    """Build SQL that counts the characters matched by a pattern, which must only match ASCII."""
    remainder = f"regexp_replace({text}, {constant(ascii_pattern)}, '')"
    return f"(octet_length({text}) - octet_length({remainder}))"


def _contains_phrase(phrases: tuple[str, ...], max_chars: int) -> str:
    has_phrase = any_of(f"contains(folded, {constant(phrase)})" for phrase in phrases)
    return f"(chars <= {max_chars} AND {let('folded', 'lower(line)', has_phrase)})"


def _classify_line(rules: QualityRules) -> str:
    """Build SQL that labels ``line`` with the first rule it fails, or as 'blank' or 'prose'."""
    item_count = f"regexp_count(line, {_MENU_SEPARATOR}) + 1L"
    is_menu = let(
        "items", item_count, f"items >= 3 AND chars <= items * {rules.menu_item_chars}"
    )
    is_link = _contains_phrase(rules.navigation_phrases, 2 * rules.menu_item_chars)
    noise_chars = f"{_count('line', f'{_SYMBOL}+')} + {_count('line', '[!?][!?]+')}"
    is_noisy = f"{noise_chars} > {double(rules.max_noise_share)} * chars"
    branches = {
        f"line NOT RLIKE {_WORD}": "'blank'",
        f"{is_menu} OR {is_link}": "'navigation'",
        _contains_phrase(
            rules.boilerplate_phrases, rules.notice_chars
        ): "'boilerplate'",
        f"line NOT RLIKE {_SENTENCE_END} OR {is_noisy}": "'punctuation'",
    }
    return case_when(branches, "'prose'")


def _classify_lines(rules: QualityRules) -> str:
    line_struct = struct_of(
        {"line": "line", "chars": "chars", "verdict": _classify_line(rules)}
    )
    return rf"transform(split(text, '\n'), line -> {let('chars', 'length(line)', line_struct)})"


def _count_repeated_words(window: int) -> str:
    """Build SQL that counts the ``words`` covered by a repeated n-gram of length ``window``.

    Most texts take a fast path, since distinct hashes rule out repeats. The rest compare the
    n-grams themselves.
    """
    starts = f"sequence(0, size(words) - {window})"
    ngram_words = ", ".join(f"words[place + {offset}]" for offset in range(window))
    hashes = f"transform({starts}, place -> xxhash64({ngram_words}))"
    ngrams = f"transform({starts}, place -> struct(concat_ws(' ', {ngram_words}) AS phrase, place))"
    is_duplicate = (
        "one.phrase IN (get(ordered, at - 1).phrase, get(ordered, at + 1).phrase)"
    )
    dup_starts = f"sort_array(transform(filter(ordered, (one, at) -> {is_duplicate}), one -> one.place))"
    coverage = (
        f"transform(twins, (place, at) -> least({window}, get(twins, at + 1) - place))"
    )
    exact_count = let(
        "ordered",
        f"sort_array({ngrams})",
        let("twins", dup_starts, array_sum(coverage)),
    )
    all_distinct = f"size(array_distinct({hashes})) > size(words) - {window}"
    return case_when(
        {f"size(words) <= {window}": "0L", all_distinct: "0L"}, exact_count
    )


def _word_counts(rules: QualityRules) -> str:
    counts = {
        "n_words": "bigint(size(words))",
        "word_chars": "bigint(length(concat_ws('', words)))",
        "n_repeat_words": _count_repeated_words(rules.repeat_window),
    }
    return let("words", f"regexp_extract_all(text, {_WORD}, 0)", struct_of(counts))


def _clean_text() -> str:
    """Build SQL that keeps the first occurrence of each prose line, and all blank lines.

    To survive deduplication, blank lines are temporarily suffixed with a newline and their index.
    The newline is a safe delimiter because no line contains one.
    """
    dedup_keys = {
        "one.verdict = 'prose'": "one.line",
        "one.verdict = 'blank'": r"one.line || '\n' || at",
    }
    deduplicated = (
        f"array_distinct(transform(lines, (one, at) -> {case_when(dedup_keys)}))"
    )
    return rf"concat_ws('\n', transform({deduplicated}, line -> substring_index(line, '\n', 1)))"


def _assess(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def select_lines(condition: str, field: str) -> str:
        return f"transform(filter(lines, one -> one.verdict {condition}), one -> one.{field})"

    prose_lines = f"array_distinct({select_lines("= 'prose'", 'line')})"
    non_blank = select_lines("!= 'blank'", "line")
    metrics = with_columns(
        wrap_documents(docs), counts=_word_counts(rules), lines=_classify_lines(rules)
    )
    metrics = with_columns(
        metrics.select("*", "counts.*"),
        n_symbols=f"bigint({_count('text', f'{_SYMBOL}+')})",
        n_dup_lines=let(
            "worded", non_blank, "bigint(size(worded) - size(array_distinct(worded)))"
        ),
        line_chars=array_sum(select_lines("!= 'blank'", "chars")),
        prose_chars=f"length(concat_ws('', {prose_lines}))",
        **{
            f"n_{rule}_lines": f"bigint(size(filter(lines, one -> one.verdict = '{rule}')))"
            for rule in LINE_RULES
        },
    )
    is_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    metrics = with_columns(
        metrics,
        base_failed=f"n_words < {rules.min_words} OR {is_repetitive}",
        lost_share="(line_chars - prose_chars) / greatest(line_chars, 1)",
        clean_text=_clean_text(),
    )
    return with_columns(
        metrics,
        kept=f"NOT base_failed AND lost_share <= {double(rules.max_lost_share)}",
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return word and line counts, the ``kept`` flag and ``clean_text`` for each row.

    ``base_failed`` flags text that is too short or too repetitive, regardless of the line rules.
    Null or empty text has no words and is rejected. Rows are evaluated independently, so duplicates,
    ties and null ids have no effect. Thresholds are inclusive.
    """
    return _assess(docs, rules).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_share",
        "clean_text",
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their rejected lines removed."""
    assessed = _assess(docs, rules).select("original", "kept", "clean_text")
    return unwrap_with_text(filter_without_pushdown(assessed, "kept"), "clean_text")
