"""Tests for exact substring deduplication."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from shiftgauge.llm.queries import repeated_passages
from shiftgauge.llm.substrings import (
    find_repeated_spans,
    remove_repeated_spans,
    trim_documents,
)
from shiftgauge.operators.frames import create_small_df
from tests.llm.corpora import (
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    make_sentence,
    make_ngrams,
    split_words,
)


def reference_substring_removal(rows, window_size: int) -> list[tuple]:
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in make_ngrams(split_words(text), window_size):
            first_doc_ids.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        words, removed_indices = split_words(text), set()
        for i, ngram in enumerate(make_ngrams(words, window_size)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed_indices.update(range(i, i + window_size))
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append((doc_id, len(words), len(removed_indices), deduplicated_text))
    return results


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("size", [1, 7])
def test_matches_reference_on_dense_ngram_graph(spark, size):
    rows = [(n % 55, make_sentence(n, n, vocabulary=2 + n % 3)) for n in range(70)]
    result_df = remove_repeated_spans(documents(spark, rows), size)
    assert count_row_occurrences(result_df) == Counter(
        reference_substring_removal(rows, size)
    )


def test_matches_reference_on_edge_cases_cycles_and_widely_shared_passage(spark):
    rng = random.Random(5)
    passage = make_sentence("passage", 120).split()
    rows = [
        *make_edge_case_rows(),
        (907, "la\n" * 60),
        (908, make_sentence("long", 20_000)),
        (909, make_sentence("no id", 60)),
    ]
    for n in range(100):
        start = rng.randrange(40)
        excerpt = " ".join(passage[start : start + rng.randrange(45, 80)])
        rows.append((n, f"{make_sentence(n, n % 7)} {excerpt} {make_sentence(-n, 30)}"))
    rows.append((200, f"{make_sentence('twice', 60)} {make_sentence('twice', 60)}"))
    assert count_row_occurrences(
        remove_repeated_spans(documents(spark, rows))
    ) == Counter(reference_substring_removal(rows, 50))


def test_repeated_spans_are_split_only_at_branches(spark):
    words = make_sentence(1, 300).split()
    full_text = " ".join(words)
    prefix = " ".join(words[:100])
    other_text = make_sentence(2, 200)
    rows = [
        (1, full_text),
        (2, f"two more {full_text}"),
        (3, f"{prefix} ends"),
        (4, other_text),
        (5, f"so {other_text}"),
    ]
    assert sorted(find_repeated_spans(documents(spark, rows)).collect()) == [
        (2, 2, 102, 1),
        (2, 53, 302, 1),
        (3, 0, 100, 1),
        (5, 1, 201, 4),
    ]


def test_trim_documents_preserves_columns_and_line_breaks(spark):
    cases = [
        (" a b\nc  d ", " a b\nc  d "),
        ("one\n\na b c two\tthree\nb c d", "one\n\ntwo\tthree\n"),
        ("a b c\né 😀", "é 😀"),
        ("a b c d", ""),
        ("", ""),
        (None, None),
    ]
    rows = [(n, text, "own") for n, (text, _) in enumerate(cases)]
    docs_df = create_small_df(spark, rows, "doc_id bigint, text string, starts string")
    expected = Counter((n, text, "own") for n, (_, text) in enumerate(cases))
    assert count_row_occurrences(trim_documents(docs_df, window=3)) == expected


def test_empty_input_produces_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0


def test_corpus_report_matches_reference(spark, small, sample):
    reference_rows = reference_substring_removal(sample, 50)
    expected = Counter(
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_rows
    )
    assert count_row_occurrences(repeated_passages(spark, small)) == expected
