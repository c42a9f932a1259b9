"""Tests for the probabilistic suffix tree against a dict-based reference implementation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftgauge.llm.grams import sort_hashes
from shiftgauge.llm.queries import language_model_scores
from shiftgauge.llm.suffix_tree import TreeSettings, fit_tree, score_documents
from shiftgauge.llm.token_blocks import tokenize
from tests.comparing import assert_rows
from tests.llm.corpora import documents, folded, make_edge_case_rows, split_words

END = None


def tokens_of(text: str | None) -> list:
    return [*split_words(folded(text)), END]


class ReferenceSuffixTree:
    def __init__(self, texts, settings: TreeSettings) -> None:
        self.settings = settings
        self.counts = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for depth in range(len(history) + 1):
                    self.counts[history[depth:]][token] += 1
        self.size = self.counts[()].total()
        min_count = settings.min_count
        self.nodes, self.retained = {}, {()}
        for context in sorted(filter(None, self.counts), key=len):
            if frequent_words := [
                word
                for word, count in self.counts[context].items()
                if count >= min_count
            ]:
                self.add_node(context, frequent_words)

    def steps(self, text):
        tokens = [END, *tokens_of(text)]
        depth = self.settings.max_depth
        return [
            (tuple(tokens[max(i - depth, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def add_node(self, context, frequent_words) -> None:
        counts = self.counts[context]
        settings = self.settings
        parent_probs = {
            word: self.probability(context[1:], word) for word in frequent_words
        }
        node_probs = {
            word: (
                counts[word] - settings.discount + settings.prior * parent_probs[word]
            )
            / (counts.total() + settings.prior)
            for word in frequent_words
        }
        remaining_mass = 1 - sum(node_probs.values())
        backoff = remaining_mass / (1 - sum(parent_probs.values()))
        self.nodes[context] = node_probs, backoff
        divergence = sum(
            p * math.log(p / parent_probs[w]) for w, p in node_probs.items()
        ) + remaining_mass * math.log(backoff)
        if counts.total() * divergence >= settings.min_gain * len(node_probs):
            self.retained.update(context[depth:] for depth in range(len(context)))

    def probability(self, context, word) -> float:
        if context:
            node_probs, backoff = self.nodes[context]
            return node_probs.get(word) or backoff * self.probability(context[1:], word)
        return (self.counts[()][word] + 0.1) / (
            self.size + 0.1 * (len(self.counts[()]) + 1)
        )

    def describe(self, text) -> tuple:
        """Return the total, known and training token counts, then the unigram and tree scores."""
        base_score = score = 0.0
        for history, token in self.steps(text):
            while history not in self.retained:
                history = history[1:]
            base_score += math.log10(self.probability((), token))
            score += math.log10(self.probability(history, token))
        tokens = tokens_of(text)
        return (
            len(tokens),
            sum(token in self.counts[()] for token in tokens),
            self.size,
            base_score,
            score,
        )


def sentences(seed: int) -> str:
    """Generate text that needs a deep context: the word after "of the" depends on the one before."""
    rng = random.Random(seed)
    phrases = ["Top of the hill", "end of the road", *"abcdef", f"rare{seed}"]
    return " ".join(rng.choices(phrases, k=seed % 30))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "settings", [TreeSettings(), TreeSettings(max_depth=4, min_count=43)]
)
def test_scores_match_reference_tree(spark, settings):
    rows = [*((n, sentences(n)) for n in range(400)), *make_edge_case_rows()]
    held_out_mask = [doc_id is not None and doc_id % 10 == 0 for doc_id, _ in rows]
    reference = ReferenceSuffixTree(
        [text for (_, text), held_out in zip(rows, held_out_mask) if not held_out],
        settings,
    )
    assert ("top", "of", "the") in reference.retained and len(reference.retained) < len(
        reference.nodes
    )

    blocks = tokenize(
        documents(spark, rows), F.expr("doc_id % 10 = 0"), block_bytes=2_000
    )
    scores_df = score_documents(blocks, fit_tree(blocks, settings)).drop("mean_context")
    assert_rows(
        scores_df,
        [
            (n, held_out, *reference.describe(text))
            for (n, text), held_out in zip(rows, held_out_mask)
        ],
    )


def test_learns_rare_phrase_in_large_corpus(spark):
    phrase = "amber herons wade slowly"
    texts = [*["filler " * 10_000] * 105, *[phrase] * 5]
    tree = fit_tree(tokenize(documents(spark, list(enumerate(texts)))))
    scores_df = score_documents(tokenize(documents(spark, [(1, phrase)])), tree)
    *token_counts, base_score, score = ReferenceSuffixTree(
        texts, TreeSettings()
    ).describe(phrase)
    assert score > base_score + 10
    assert_rows(
        scores_df.drop("mean_context"), [(1, False, *token_counts, base_score, score)]
    )


def test_probabilities_sum_to_one_for_every_context():
    reference = ReferenceSuffixTree(map(sentences, range(100)), TreeSettings())
    for context in reference.nodes:
        words = [*reference.counts[()], "never seen"]
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1)


def test_fitted_tree_is_sensitive_to_word_order_in_unseen_documents(spark):
    tree = fit_tree(tokenize(documents(spark, [(n, sentences(n)) for n in range(300)])))
    rows = [
        (1, "top of the hill end of the road"),
        (2, "top of the road end of the hill"),
    ]
    natural, swapped = sorted(
        score_documents(tokenize(documents(spark, rows)), tree).collect()
    )
    assert natural.base_score == pytest.approx(swapped.base_score)
    assert natural.score > swapped.score + 2


def test_all_tokens_are_unknown_without_training_rows(spark):
    blocks = tokenize(documents(spark, [(1, "a b"), (2, None)]), F.lit(True))
    scores = sorted(score_documents(blocks, fit_tree(blocks)).collect())
    assert scores == [
        (1, True, 3, 0, 0, 0.0, 0.0, 0.0),
        (2, True, 1, 0, 0, 0.0, 0.0, 0.0),
    ]
    empty_blocks = tokenize(documents(spark, []))
    assert score_documents(empty_blocks, fit_tree(empty_blocks)).count() == 0


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark, small, sample):
    held_out_ids = {
        doc_id for doc_id, _ in sample if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceSuffixTree(
        [text for n, text in sample if n not in held_out_ids], TreeSettings()
    )
    expected = [(n, n in held_out_ids, *reference.describe(text)) for n, text in sample]
    assert_rows(language_model_scores(spark, small).drop("mean_context"), expected)
    gains = [
        score - base_score
        for _, held_out, *_, base_score, score in expected
        if held_out
    ]
    assert sum(gain > 0 for gain in gains) > 0.8 * len(gains)


@pytest.mark.parametrize(("size", "bits"), [(0, 63), (1, 63), (5_000, 63), (5_000, 16)])
def test_sort_hashes_matches_stable_sort_even_when_only_low_bits_differ(size, bits):
    hashes = np.tile(np.random.default_rng(1).integers(-(2**bits), 2**bits, size), 2)
    sort_indices, sorted_hashes = sort_hashes(hashes)
    assert sort_indices.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert sorted_hashes.tolist() == sorted(hashes)
