"""Tests for the positional index and benchmark contamination search."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from shiftgauge.llm import decontamination
from shiftgauge.llm.decontamination import (
    build_index,
    drop_contaminated,
    find_matches,
    measure_contamination,
)
from shiftgauge.llm.queries import benchmark_overlap
from shiftgauge.llm.tables import store
from shiftgauge.operators.frames import create_small_df
from tests.llm.corpora import (
    assert_preserves_columns,
    count_row_occurrences,
    documents,
    folded,
    make_edge_case_rows,
    make_sentence,
    make_ngrams,
)


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def build_ngram_index(items, size: int) -> dict[tuple, set]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in make_ngrams(terms(text), min(size, len(terms(text))) or 1):
            item_ids_by_ngram[ngram].add(None if item_id is None else str(item_id))
    return item_ids_by_ngram


def reference_contamination_metrics(rows, items) -> list[tuple]:
    item_ids_by_ngram = build_ngram_index(items, 10)
    results = []
    for doc_id, text in rows:
        words = terms(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(make_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        results.append(
            (doc_id, len(words), len(hit_positions), ",".join(sorted(matched_ids)))
        )
    return results


def reference_matches(rows, items, size: int, slop: int):
    for ngram, item_ids in build_ngram_index(items, size).items():
        for doc_id, text in rows:
            words = terms(text)
            for start in (i for i, word in enumerate(words) if word == ngram[0]):
                lookahead = enumerate(
                    words[start : start + len(ngram) + slop], start + 1
                )
                ends = [
                    next((end for end, word in lookahead if word == term), 0)
                    for term in ngram
                ]
                if all(ends):
                    is_exact = ends[-1] - start == len(ngram)
                    yield from (
                        (doc_id, item_id, start, ends[-1], is_exact)
                        for item_id in item_ids
                    )


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_equal_reference_across_segments_and_blocks(spark, slop):
    rows = [(n, make_sentence(n, n % 37, vocabulary=4)) for n in range(90)]
    items = [(n, make_sentence(-n, n % 9, vocabulary=5)) for n in range(25)]
    index = store(build_index(documents(spark, rows), segment_bytes=600), "index")
    matches = find_matches(
        index, benchmark(spark, items), window=5, slop=slop, block_bytes=250
    )
    actual = count_row_occurrences(
        matches, "doc_id", "item_id", "start", "end", "is_exact"
    )
    assert actual == Counter(reference_matches(rows, items, 5, slop))
    assert {match[-1] for match in actual} == {True, slop == 0}


@pytest.mark.usefixtures("as_if_huge")
def test_handles_edge_case_documents_and_benchmark_items(spark):
    passage = make_sentence("repeated", 14)
    items = [
        (9, passage),
        (9, passage),
        (10, passage.upper()),
        (2, "la, LA"),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, make_sentence("no id", 10)), (5, "école İ"), (6, "ONE")]
    rows = [
        *make_edge_case_rows(),
        (1, make_sentence("repeated", 9)),
        (2, passage.replace(" ", "-")),
    ]
    docs = documents(spark, rows)
    expected = reference_contamination_metrics(rows, items)
    metrics = measure_contamination(docs, benchmark(spark, items))
    actual = metrics.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')"
    )
    assert count_row_occurrences(actual) == Counter(expected)
    assert (2, 14, 14, "10,9") in expected

    decontaminated = drop_contaminated(docs, benchmark(spark, items))
    assert_preserves_columns(decontaminated, docs)
    assert count_row_occurrences(decontaminated, "doc_id", "text") == Counter(
        r for r, e in zip(rows, expected) if not e[2]
    )


def test_inserted_word_yields_only_proximity_match(spark):
    words = make_sentence(1, 12).split()
    docs = documents(spark, [(1, " ".join([*words[:6], "indeed", *words[6:]]))])
    (row,) = measure_contamination(
        docs, benchmark(spark, [(1, " ".join(words))])
    ).collect()
    assert (row.n_hit, row.n_near, row.item_ids) == (0, 13, [])


def test_handles_empty_inputs(spark):
    assert (
        measure_contamination(
            documents(spark, []), benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )
    metrics = measure_contamination(
        documents(spark, [(1, "a b"), (2, "")]), benchmark(spark, [])
    )
    assert sorted(metrics.collect()) == [(1, 2, 0, 0, []), (2, 0, 0, 0, [])]


def test_benchmark_overlap_matches_reference(spark, small, sample):
    items = spark.read.parquet(f"{small}/benchmark.parquet").collect()
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids and item_ids.split(",")),
            hashlib.sha256(item_ids.encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_contamination_metrics(
            sample, items
        )
    )
    assert (
        count_row_occurrences(benchmark_overlap(spark, small).drop("n_near"))
        == expected
    )
    assert any(row[-1] for row in expected)


def test_positions_are_continuous_in_multi_megabyte_segment(spark):
    passage = "one two three four five six seven eight nine ten"
    filler = f"{'x' * 999} " * 1100
    rows = [
        (1, passage),
        (2, filler + passage),
        (3, None),
        (4, filler),
        (5, f"so {passage}"),
    ]
    metrics = measure_contamination(
        documents(spark, rows).coalesce(1), benchmark(spark, [(7, passage)])
    )
    actual = {row.doc_id: (row.n_words, row.n_hit) for row in metrics.collect()}
    assert actual == {1: (10, 10), 2: (1110, 10), 3: (0, 0), 4: (1100, 0), 5: (11, 10)}


def test_unrelated_words_and_duplicate_items_do_not_grow_intermediate_tables(
    spark, monkeypatch
):
    row_counts = Counter()

    def store_and_count(rows, purpose):
        stored = store(rows, purpose)
        row_counts[purpose] += stored.count()
        return stored

    monkeypatch.setattr(decontamination, "store", store_and_count)
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs = documents(
        spark, [(1, " ".join([*(f"other{n}" for n in range(500)), passage]))]
    )
    items = benchmark(spark, [(n, passage) for n in range(40)])
    (row,) = measure_contamination(docs, items).collect()
    assert row == (1, 512, 12, 12, sorted(map(str, range(40))))
    assert row_counts == {"index": 12 + 1, "matches": 3}
