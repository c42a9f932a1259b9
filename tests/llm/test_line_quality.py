"""Tests for line-level cleaning and document quality filtering."""

from __future__ import annotations

import re
from collections import Counter

from shiftgauge.llm.line_quality import QualityRules, assess_quality, clean_documents
from shiftgauge.llm.queries import quality_verdicts
from tests.llm.corpora import (
    assert_preserves_columns,
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    make_sentence,
    make_ngrams,
    split_words,
)

COUNTS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_quality_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = make_ngrams(words, 5)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_quality_counts_match_reference(spark, sample):
    boundary_text = f"a b c d e {make_sentence(1, 40)} a b c d e"
    repetitive_rows = [
        (n, make_sentence(n, 4 + n, vocabulary=3).replace("a e", "a\ne"))
        for n in range(40)
    ]
    rows = [
        *sample[:200],
        *make_edge_case_rows(),
        *repetitive_rows,
        (1, boundary_text),
        (2, "x\n\n \n\nx\r\nx\n \n"),
    ]
    assert reference_quality_counts(1, boundary_text)[-2:] == (10, False)
    actual = count_row_occurrences(assess_quality(documents(spark, rows)), *COUNTS)
    assert actual == Counter(reference_quality_counts(*row) for row in rows)


def test_drops_failing_lines_and_preserves_remaining_text(spark):
    first = make_sentence(1, 60)
    second = f"  {make_sentence(2, 60)} and a trailing word"
    lines = [
        "Home | About us | Contact.",
        "Skip to content",
        first,
        "",
        "a heading without an end",
        "BUY!! NOW!! CHEAP!!",
        "Oh yes.",
        "",
        second,
        "Oh yes.",
        "© Nobody. All Rights Reserved.",
    ]
    (row,) = assess_quality(documents(spark, [(1, "\n".join(lines))])).collect()
    assert row.clean_text == "\n".join([first, "", "Oh yes.", "", second])
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert row.kept and row.n_dup_lines == 1


def test_rejects_document_exceeding_max_lost_share(spark):
    line = make_sentence(1, 20)
    rows = [(1, f"{line}\n{'#' * len(line)}"), (2, f"{line}\n#{'#' * len(line)}")]
    results = assess_quality(documents(spark, rows), QualityRules(max_lost_share=0.5))
    assert set(count_row_occurrences(results, "doc_id", "base_failed", "kept")) == {
        (1, False, True),
        (2, False, False),
    }


def test_cleaning_preserves_columns_and_updates_n_chars(spark):
    line = make_sentence(1, 30)
    docs = documents(spark, [(1, f"{line}\nRead more"), *make_edge_case_rows()])
    cleaned = clean_documents(docs)
    assert_preserves_columns(cleaned, docs)
    expected = [
        (1, line),
        *(
            row
            for row in make_edge_case_rows()
            if not reference_quality_counts(*row)[-1]
        ),
    ]
    assert count_row_occurrences(cleaned, "doc_id", "text", "n_chars") == Counter(
        (*row, len(row[1])) for row in expected
    )
    assert clean_documents(documents(spark, [])).count() == 0


def test_quality_verdicts_agree_with_labels_without_shuffles_or_python_udfs(
    spark, small
):
    results = quality_verdicts(spark, small)
    assert not re.search(
        "Exchange|Python|Arrow", results._jdf.queryExecution().executedPlan().toString()
    )
    labelled = results.join(spark.read.parquet(f"{small}/labels.parquet"), "doc_id")
    outcome_counts = count_row_occurrences(labelled, "quality", "base_failed", "kept")
    assert outcome_counts[1, False, False] <= 0.01 * outcome_counts[1, False, True]
    assert outcome_counts[0, False, True] <= 0.1 * outcome_counts[0, False, False]
