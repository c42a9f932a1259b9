"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftgauge.llm import shingles
from shiftgauge.llm.components import connected_components
from shiftgauge.llm.jaccard import (
    _SimilarityJoin,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from shiftgauge.llm.jaccard_prefixes import (
    explode_blocks,
    shared_prefixes,
    shingle_blocks,
)
from shiftgauge.llm.jaccard_tiles import (
    Similarity,
    find_central_pairs,
    find_candidate_pairs,
)
from shiftgauge.llm.queries import near_duplicate_groups
from shiftgauge.llm.tables import store
from tests.llm.corpora import (
    assert_preserves_columns,
    count_row_occurrences,
    documents,
    folded,
    make_edge_case_rows,
    make_sentence,
    make_ngrams,
    split_words,
)


def shingle_set(text: str | None, size: int) -> frozenset:
    words = split_words(folded(text))
    return frozenset(make_ngrams(words, min(size, len(words)) or 1))


def meets_jaccard_threshold(left: frozenset, right: frozenset, percent: int) -> bool:
    min_size, max_size = sorted([len(left), len(right)])
    passes_size_filter = 100 * min_size >= percent * max_size > 0
    return passes_size_filter and 100 * len(left & right) >= percent * len(left | right)


def reference_clusters(rows, config: Similarity) -> list[tuple]:
    shingle_sets = [shingle_set(text, config.words) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if clusters[left] is not clusters[right] and meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], config.percent
        ):
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    min_doc_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return list(
        zip(
            (row[0] for row in rows),
            map(len, shingle_sets),
            min_doc_ids,
            map(len, clusters),
        )
    )


def make_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate base texts of varying length plus variants, each a small edit of an earlier text."""
    rng, texts = random.Random(seed), []
    for length in (2, 5, 16, 31, 35, 66, 130):
        variants = [make_sentence(length, length, vocabulary=40).split()]
        for _ in range(45):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = make_sentence(
                rng.random(), 3
            ).split()[: rng.randrange(3)]
            variants.append(words)
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@given(
    st.sets(st.integers(-500, 500), min_size=1),
    st.sets(st.integers(-500, 500), min_size=1),
)
@settings(deadline=None, database=None)
def test_bitmaps_give_upper_bound_on_overlap(left, right):
    arrays = [np.array(sorted(values)) for values in (left, right, left | right)]
    bitmaps = shingles.fold(list(map(shingles.bitmap, arrays)))
    indices = np.arange(3)
    bounds = shingles.overlap_bounds(
        np.array(list(map(len, arrays))), bitmaps, indices, indices
    )
    assert shingles.overlap(*arrays[:2]) == len(left & right) <= bounds[0, 1]
    assert bounds[0, 2] == len(left)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("similarity", [Similarity(4, 85, 4), Similarity(2, 45, 8)])
def test_clusters_match_reference(spark, similarity):
    rows = make_near_duplicates(similarity.percent) + make_edge_case_rows()
    actual = group_near_duplicates(documents(spark, rows), similarity)
    assert count_row_occurrences(actual) == Counter(
        reference_clusters(rows, similarity)
    )


def test_join_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    words = make_sentence("limit", 21).split()
    boundary_rows = [
        (2000, " ".join(words[:20])),
        (2001, " ".join(words[:17])),
        (2002, " ".join(words)),
    ]
    rows = make_near_duplicates(1) + boundary_rows
    representative_ids = {}
    for doc_id, text in sorted(rows):
        representative_ids.setdefault(shingle_set(text, 1), doc_id if text else None)
    expected = Counter(
        (
            representative_ids[left],
            representative_ids[right],
            len(left & right),
            len(left | right),
        )
        for left, right in combinations(representative_ids, 2)
        if meets_jaccard_threshold(left, right, 85)
    )
    members, pairs = find_similar_pairs(
        documents(spark, rows), Similarity(1, 85, cell_side=8)
    )
    assert count_row_occurrences(members) == Counter(
        (n, representative_ids[shingle_set(text, 1)]) for n, text in rows
    )
    assert count_row_occurrences(pairs) == expected
    assert [pair for pair in expected if pair[0] >= 2000] == [
        (2000, 2001, 17, 20),
        (2000, 2002, 20, 21),
    ]


def test_connects_large_cluster_without_enumerating_all_pairs(spark):
    rows = [(n, f"{make_sentence('shared', 100)} word{n}") for n in range(1500)]
    join = _SimilarityJoin(documents(spark, rows), Similarity())
    candidates = store(
        find_central_pairs(join.seats, join.sets, join.similarity), "proposed"
    )
    assert candidates.count() < 3 * len(rows)
    assert list(
        count_row_occurrences(connected_components(candidates), "root").values()
    ) == [len(rows) - 1]
    assert list(count_row_occurrences(join.components(), "root").values()) == [
        len(rows) - 1
    ]


def test_prunes_templated_texts_that_cannot_meet_threshold(spark):
    rows = [
        (n, f"{make_sentence('template', 100)} {make_sentence(n, 14 + n % 12)}")
        for n in range(600)
    ]
    join = _SimilarityJoin(documents(spark, rows), Similarity())
    assert join.seats.isEmpty()


def test_candidate_pairs_in_large_tile_require_is_host_on_either_side(spark):
    tile_assignments = spark.range(300).selectExpr(
        "0L AS tile", "id AS set_id", "id < 2 AS is_host"
    )
    sets = spark.range(300).selectExpr(
        "id AS set_id", "9L AS size", "unhex(md5('')) AS bitmap"
    )
    pairs = find_candidate_pairs(
        tile_assignments.selectExpr("*", "set_id AS label"),
        sets,
        Similarity(cell_side=16),
    )
    assert set(count_row_occurrences(pairs)) == {
        pair for pair in combinations(range(300), 2) if pair[0] < 2
    }


def test_prefixes_contain_rarest_shared_shingles_regardless_of_partitioning(spark):
    texts = [
        "all many two only",
        "all many two else",
        "all many more",
        "all",
        "all",
        "",
    ]
    blocks = shingle_blocks(documents(spark, enumerate(texts)), words=1, block_bytes=50)
    sets = explode_blocks(blocks, "document").selectExpr(
        "row_id AS set_id", "document.doc_id"
    )
    prefixes = (
        shared_prefixes(blocks, percent=50).join(sets, "set_id").filter("doc_id < 3")
    )
    assert set(count_row_occurrences(prefixes, "doc_id", "remaining")) == {
        (0, 3),
        (0, 2),
        (1, 3),
        (1, 2),
        (2, 2),
    }
    assert sorted(count_row_occurrences(prefixes, "shingle", "remaining").values()) == [
        2,
        3,
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = make_sentence("copied", 80)
    rows = [
        *make_edge_case_rows(),
        (5, text),
        (4, f"{text} more"),
        (6, text.upper()),
        (7, "one"),
        (8, ""),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert_preserves_columns(deduplicated, docs)
    duplicate_text = make_sentence("repeated", 70)
    dropped_rows = [
        (5, text),
        (6, text.upper()),
        (7, "one"),
        (903, duplicate_text),
        (None, duplicate_text),
    ]
    assert count_row_occurrences(deduplicated, "doc_id", "text") == Counter(
        rows
    ) - Counter(dropped_rows)


def test_empty_input_has_no_clusters(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_block_without_words_has_no_prefixes(spark):
    blocks = shingle_blocks(documents(spark, [(1, None), (2, " ")]), words=4)
    assert shared_prefixes(blocks, percent=85).count() == 0


def test_sample_corpus_clusters_match_reference(spark, small, sample):
    expected = reference_clusters(sample, Similarity(words=4, percent=85))
    assert count_row_occurrences(near_duplicate_groups(spark, small)) == Counter(
        expected
    )
