"""Document scoring with a word-level probabilistic suffix tree.

The root is the additively smoothed unigram distribution. Each deeper node represents a context of
preceding words, and its parent is that context without the oldest word. A node has explicit
estimates for words that frequently follow it and backs off to its parent for the remaining
probability mass. It is retained only if its distribution diverges significantly from its parent's
or a longer context depends on it. Each token is scored using the longest retained suffix of its
context.

Words and n-grams are identified by 64-bit hashes. Both the root and the deeper nodes grow with the
corpus, so they are kept in distributed tables, and each token block joins the entries it needs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftgauge.errors import validate_non_negative, validate_integer
from shiftgauge.functions.sql import double
from shiftgauge.llm.arrays import lengths_to_offsets
from shiftgauge.llm.grams import find_frequent_ngrams, lookup_ngrams, token_values
from shiftgauge.llm.tables import store, store_result, total
from shiftgauge.llm.tasks import arrow_schema, release_memory
from shiftgauge.llm.token_blocks import Tokens
from shiftgauge.operators.frames import aggregate, with_columns, union_all

_NGRAM_COLUMNS = ["depth", "gram", "context", "parent_gram", "parent_context"]
_SCORES_SCHEMA = """
    doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double, mean_context double
"""

# Lookup value kinds: an n-gram's own count or estimate, and its backoff weight as a context.
_KINDS = _OWN, _BACKOFF = 0, 1

# Number of scoring passes. Only one pass's lookups are on disk at a time, which limits disk usage.
_TURNS = 2


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting the suffix tree.

    A context of up to ``max_depth`` words gets an estimate for a word if they occur together at
    least ``min_count`` times, regardless of corpus size. Each estimate subtracts ``discount`` from
    the count and is smoothed towards the parent's with ``prior`` pseudo-observations. A context
    passes the pruning test if its count times its Kullback-Leibler divergence from its parent, in
    nats, is at least ``min_gain`` per estimate. The root adds ``pseudocount`` to the count of every
    word, including the unknown word.
    """

    max_depth: int = 3
    min_count: int = 5
    discount: float = 0.75
    prior: float = 20.0
    min_gain: float = 2.0
    pseudocount: float = 0.1

    def __post_init__(self) -> None:
        validate_integer("max_depth", self.max_depth, 1)
        validate_integer("min_count", self.min_count, 1)
        for name in ("prior", "pseudocount"):
            validate_non_negative(name, getattr(self, name), positive=True)
        if not 0 < self.discount < 1:
            raise ValueError(
                f"discount must lie between 0 and 1, not {self.discount!r}"
            )


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree: the root's ``word`` and ``count``, and the deeper nodes' estimates."""

    vocabulary: DataFrame
    transitions: DataFrame
    train_tokens: int
    pseudocount: float
    root_mass: float
    max_depth: int


def _deterministic_sum(expr: str) -> str:
    """Build a SQL sum that is independent of row order.

    Uses fixed-point arithmetic with 80 fractional bits across two integers, so values must be
    small to avoid overflow.
    """
    coarse_scale = double(2**50)
    fine_scale = double(2**30)
    scaled = f"({expr}) * {coarse_scale}"
    remainder = f"bigint(({scaled} - bigint({scaled})) * {fine_scale})"
    return (
        f"((sum(bigint({scaled})) + sum({remainder}) / {fine_scale}) / {coarse_scale})"
    )


def _estimate_distributions(
    ngrams: DataFrame, parent_level: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Estimate the smoothed distributions at one depth and test each against its parent's.

    A context is an n-gram of the previous depth, so ``parent_level`` also supplies its count and
    parent. Joins read materialized tables so that Spark can split skewed keys across tasks.
    """
    parents = parent_level.selectExpr(
        "gram AS parent_gram", "probability AS inherited", "at_root"
    )
    contexts = parent_level.selectExpr(
        "gram AS context", "count AS seen", "parent_gram AS parent_context"
    )
    prior = double(settings.prior)
    discount = double(settings.discount)
    df = with_columns(
        ngrams.join(parents, "parent_gram").join(contexts, "context"),
        probability=f"(count - {discount} + {prior} * inherited) / (seen + {prior})",
    )
    df = store(df, "estimates")
    nodes = aggregate(
        df,
        ["context"],
        rest=f"1 - {_deterministic_sum('probability')}",
        inherited_rest=f"1 - {_deterministic_sum('inherited')}",
        own_divergence=_deterministic_sum("probability * ln(probability / inherited)"),
        estimates="count(*)",
    )
    df = with_columns(
        df.join(store(nodes, "nodes"), "context"), backoff="rest / inherited_rest"
    )
    gain = "seen * (own_divergence + rest * ln(backoff))"
    passes = f"{gain} >= {double(settings.min_gain)} * estimates AS passes"
    return df.selectExpr(
        *_NGRAM_COLUMNS, "count", "probability", "at_root", "backoff", passes
    )


def _grow_and_prune(
    root: DataFrame, ngrams: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Estimate distributions top-down, then prune the tree bottom-up."""
    levels = [root]
    for depth in range(1, settings.max_depth + 1):
        level = _estimate_distributions(
            ngrams.filter(f"depth = {depth}"), levels[-1], settings
        )
        levels.append(store(level, "level"))
    retained = [levels[-1].filter("passes")]
    for level in reversed(levels[1:-1]):
        parents = (
            retained[-1]
            .selectExpr("parent_context AS context", "true AS needed")
            .distinct()
        )
        flagged = level.join(store(parents, "needed"), "context", "left")
        retained.append(flagged.filter("passes OR needed").drop("needed"))
    return union_all(retained).drop("passes")


def fit_tree(blocks: DataFrame, settings: TreeSettings = TreeSettings()) -> SuffixTree:
    """Fit a suffix tree on the output of ``tokenize``, excluding held-out documents.

    Counts are exact and independent of partitioning. Duplicate rows are counted each time. With no
    training rows, every token maps to the unknown word, which then has probability 1.
    """
    words = blocks.selectExpr("inline(arrays_zip(words, counts))").filter("counts > 0")
    vocabulary = store(
        aggregate(words, ["words AS word"], count="sum(counts)"), "vocabulary"
    )
    train_tokens, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    root_mass = train_tokens + settings.pseudocount * (vocab_size + 1)
    root_probability = f"(count + {double(settings.pseudocount)}) / {double(root_mass)}"
    root = vocabulary.filter(f"count >= {settings.min_count}").selectExpr(
        "word AS gram",
        "bigint(NULL) AS parent_gram",
        "count",
        f"{root_probability} AS probability",
        f"{root_probability} AS at_root",
    )

    def build_transitions() -> DataFrame:
        ngrams = find_frequent_ngrams(
            blocks, train_tokens, settings.min_count, settings.max_depth
        )
        return _grow_and_prune(root, store(ngrams, "grams"), settings)

    transitions = store_result(blocks.sparkSession, build_transitions, "transitions")
    return SuffixTree(
        vocabulary,
        transitions,
        train_tokens,
        settings.pseudocount,
        root_mass,
        settings.max_depth,
    )


def _build_lookup_table(tree: SuffixTree, depth: int) -> DataFrame:
    """Build the lookup table of n-gram counts or estimates and backoff weights for one depth.

    Estimates are expressed as ratios to the root probability.
    """

    def select_entries(
        df: DataFrame, ngram_col: str, kind: int, expr: str
    ) -> DataFrame:
        return df.selectExpr(
            f"{ngram_col} AS gram", f"{kind} AS kind", f"double({expr}) AS value"
        )

    estimates, next_level = (
        tree.transitions.filter(f"depth = {n}") for n in (depth, depth + 1)
    )
    if depth:
        entries = select_entries(estimates, "gram", _OWN, "probability / at_root")
    else:
        entries = select_entries(tree.vocabulary, "word", _OWN, "count")
    if depth == tree.max_depth:
        return entries
    return entries.union(
        select_entries(next_level, "context", _BACKOFF, "backoff").distinct()
    )


def _score_tokens(
    tokens: Tokens, lookups: pa.Table, max_depth: int
) -> tuple[np.ndarray, ...]:
    """Return each token's training count, log10 gain and longest retained context length."""
    context_lengths = tokens.context_lengths()
    gains = np.zeros(len(context_lengths))
    depths = np.zeros(len(context_lengths), np.int32)
    counts, backoffs = token_values(tokens, lookups, 0, len(_KINDS))
    indices = np.arange(len(context_lengths))
    for depth in range(1, max_depth + 1):
        indices = indices[
            (context_lengths[indices] >= depth) & ~np.isnan(backoffs[indices - 1])
        ]
        gains[indices] += np.log10(backoffs[indices - 1])
        depths[indices] = depth
        ratios, backoffs = token_values(tokens, lookups, depth, len(_KINDS))
        matched_indices = indices[~np.isnan(ratios[indices])]
        gains[matched_indices] = np.log10(ratios[matched_indices])
    return np.nan_to_num(counts), gains, depths


def score_documents(blocks: DataFrame, tree: SuffixTree) -> DataFrame:
    """Score each document in the output of ``tokenize``, which need not be the training corpus.

    ``score`` is the log10 probability of the document's ``n_tokens`` tokens under the tree, and
    ``base_score`` uses the root alone. ``n_known`` counts the tokens seen in training, and
    ``mean_context`` is the mean length of the contexts used. Null or empty text consists of only
    the end token. Rows with a duplicate or null ``doc_id`` are scored independently.
    """
    train_tokens = tree.train_tokens
    pseudocount = tree.pseudocount
    root_mass = tree.root_mass
    max_depth = tree.max_depth
    output_schema = arrow_schema(_SCORES_SCHEMA)

    def score_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
        release_memory()
        tokens = Tokens.of(block)
        counts, gains, depths = _score_tokens(tokens, lookups, max_depth)

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, lengths_to_offsets(tokens.lengths)[:-1])

        base_scores = sum_by_document(np.log10((counts + pseudocount) / root_mass))
        columns = [
            block["doc_ids"][0].values,
            block["held_out"][0].values,
            tokens.lengths,
            sum_by_document(counts > 0),
            np.full(len(base_scores), train_tokens),
            base_scores,
            base_scores + sum_by_document(gains),
            sum_by_document(depths) / tokens.lengths,
        ]
        return pa.table(columns, schema=output_schema)

    n_tokens = max(
        train_tokens, total(blocks.selectExpr("explode(lengths) AS length"), "length")
    )

    def score_pass(pass_index: int) -> DataFrame:
        subset = blocks.filter(f"pmod(xxhash64(block), {_TURNS}) = {pass_index}").drop(
            "counts"
        )
        lookups = [
            lookup_ngrams(subset, n, _build_lookup_table(tree, n), n_tokens)
            for n in range(max_depth + 1)
        ]
        cogrouped = subset.groupBy("block").cogroup(union_all(lookups).groupBy("asker"))
        return cogrouped.applyInArrow(score_block, _SCORES_SCHEMA)

    passes = (partial(score_pass, pass_index) for pass_index in range(_TURNS))
    return union_all(
        [store_result(blocks.sparkSession, run_pass, "scores") for run_pass in passes]
    )
