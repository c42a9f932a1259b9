"""Classify URLs by a curated list, falling back to association rules mined from labelled URLs."""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.functions.sql import constant
from shiftgauge.llm.tables import store
from shiftgauge.llm.tasks import ship_library
from shiftgauge.operators.frames import aggregate
from shiftgauge.sources.scratch import temporary_tables

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = constant(r"://([^/?#]*)([^?#]*)([^#]*)")


class HostListEntry(NamedTuple):
    """A verdict for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path together, such as ``example.com/en/``."""
        return self.host + self.path


class AssociationRule(NamedTuple):
    """A rule ``tokens -> verdict`` with its ``support`` count and ``confidence``.

    ``twins`` holds ``(alias, token)`` pairs. An alias can substitute for its entry in ``tokens``
    because both occurred in exactly the same training examples.
    """

    tokens: tuple[str, ...]
    verdict: str
    support: int
    confidence: float
    twins: tuple[tuple[str, str], ...] = ()

    def met_by(self, url_tokens: set[str]) -> list[str]:
        """Return the URL tokens that satisfy the rule, or an empty list if it does not match."""
        matched = {
            token: alias for alias, token in reversed(self.twins) if alias in url_tokens
        }
        matched |= {token: token for token in self.tokens if token in url_tokens}
        return (
            [matched[token] for token in self.tokens]
            if matched.keys() >= {*self.tokens}
            else []
        )


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and search limits for association rule mining.

    A rule must reach ``min_confidence``, ``min_support`` (a fraction of the examples) and
    ``min_count`` (an absolute support count). Rules are fitted on a hash-based sample of up to
    about ``max_examples`` labelled URLs. A URL with n frequent tokens has 2^n itemsets, so
    FP-growth runs only on URLs with at most ``tokens_per_example`` frequent tokens. Longer URLs go
    through a second pass that prunes candidates unable to improve on a shorter rule. This threshold
    only splits the work between the passes and does not affect the resulting rules.
    """

    min_confidence: float = 0.95
    min_support: float = 0.01
    min_count: int = 10
    max_examples: int = 1_000_000
    tokens_per_example: int = 8


def _parse_urls(urls_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Extract ``host``, ``path`` and ``tokens``, the distinct words prefixed by URL component."""
    host, path, query = (
        f"regexp_extract(coalesce(url, ''), {_URL_PATTERN}, {n})" for n in (1, 2, 3)
    )
    parsed_df = urls_df.selectExpr(
        *keep_cols,
        f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host",
        f"{path} AS path",
        f"{query} AS query",
    )
    token_exprs = (
        rf"transform(regexp_extract_all(lower({part}), '\\p{{L}}+', 0), word -> '{part}:' || word)"
        for part in ("host", "path", "query")
    )
    distinct_tokens = F.array_distinct(F.concat(*map(F.expr, token_exprs)))
    return parsed_df.withColumn("tokens", distinct_tokens).drop("query")


class _InvertedIndex:
    """Finds the token sets contained in a URL. Each set is indexed by its least frequent token."""

    def __init__(self, token_sets: Sequence[Sequence[str]]) -> None:
        token_counts = Counter(token for tokens in token_sets for token in tokens)
        self.postings: dict[str, list[tuple[int, frozenset[str]]]] = defaultdict(list)
        for set_id, tokens in enumerate(token_sets):
            self.postings[min(tokens, key=token_counts.get)].append(
                (set_id, frozenset(tokens))
            )

    def matches(self, tokens: Iterable[str]) -> list[int]:
        """Return the indices of the token sets that are subsets of ``tokens``."""
        url_tokens = set(tokens)
        candidates = (
            posting for token in url_tokens for posting in self.postings.get(token, ())
        )
        return [set_id for set_id, token_set in candidates if token_set <= url_tokens]


class _HostListMatcher:
    """Finds the longest matching host list entry. Block takes precedence over allow on ties."""

    def __init__(self, entries: Iterable[HostListEntry]) -> None:
        self.by_host: dict[str, list[HostListEntry]] = defaultdict(list)
        for entry in entries:
            self.by_host[entry.host].append(entry)
        self.depth = max((host.count(".") + 1 for host in self.by_host), default=0)

    def decide(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Return the best match's name and verdict, or ``(None, None)`` if nothing matches."""
        labels = host.rsplit(".", self.depth)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        entries = (
            entry for domain in domains for entry in self.by_host.get(domain, ())
        )
        matches = (entry for entry in entries if path.startswith(entry.path))
        best = max(matches, key=lambda entry: (len(entry.name), entry), default=None)
        return (best.name, best.verdict) if best else (None, None)


def _count_verdicts(df: DataFrame, key: str, **extra_aggs: str) -> DataFrame:
    count_exprs = {
        verdict: f"count_if(verdict = '{verdict}')" for verdict in (ALLOW, BLOCK)
    }
    return aggregate(df, [key], **count_exprs, **extra_aggs)


def _find_frequent_tokens(
    examples_df: DataFrame, min_count: int
) -> dict[str, list[str]]:
    """Group frequent tokens that always co-occur, mapping each group's first to its aliases."""
    tokens_df = examples_df.selectExpr(
        "explode(tokens) AS token", "verdict", "xxhash64(tokens) AS example"
    )
    counts_df = _count_verdicts(
        tokens_df, "token", cover="sum(CAST(example AS DECIMAL(20, 0)))"
    )
    groups = defaultdict(list)
    for token, *fingerprint in sorted(
        counts_df.where(f"greatest(allow, block) >= {min_count}").collect()
    ):
        groups[tuple(fingerprint)].append(token)
    return {canonical: aliases for canonical, *aliases in groups.values()}


def _build_baskets(
    examples_df: DataFrame, frequent_tokens: Iterable[str], config: MiningConfig
) -> DataFrame:
    """Keep each example's frequent tokens and flag baskets that are too large for FP-growth."""
    tokens = F.array_intersect(F.split(F.lit(" ".join(frequent_tokens)), " "), "tokens")
    baskets_df = examples_df.withColumn("tokens", tokens)
    return baskets_df.withColumn(
        "is_long", F.size("tokens") > config.tokens_per_example
    )


def _mine_candidates(examples_df: DataFrame, min_count: int) -> list[tuple]:
    """Use FP-growth to find token itemsets that frequently co-occur with a verdict."""
    if (n_examples := examples_df.count()) < min_count:
        return []
    baskets_df = examples_df.select(
        F.array_append("tokens", F.col("verdict")).alias("items")
    )
    itemsets_df = (
        FPGrowth(minSupport=(min_count - 0.5) / n_examples).fit(baskets_df).freqItemsets
    )
    tokens = F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK]))).alias(
        "tokens"
    )
    with_verdict_df = itemsets_df.where(F.size(tokens).between(1, F.size("items") - 1))
    return sorted(
        tuple(row.tokens) for row in with_verdict_df.select(tokens).distinct().collect()
    )


def _extend_itemsets(spark: SparkSession, seeds: list[tuple]) -> Column:
    """Build a column of each URL's (k+1)-itemsets whose k-subsets are all in ``seeds``."""
    ship_library(spark)
    broadcast = spark.sparkContext.broadcast((_InvertedIndex(seeds), seeds))

    def extend(tokens: Iterable[str]) -> list[str]:
        index, seeds = broadcast.value
        matched = {seeds[i] for i in index.matches(tokens)}
        by_prefix = defaultdict(list)
        for seed in sorted(matched):
            by_prefix[seed[:-1]].append(seed[-1])
        candidates = (
            prefix + pair
            for prefix, suffixes in by_prefix.items()
            for pair in combinations(suffixes, 2)
        )
        return [
            " ".join(c)
            for c in candidates
            if matched.issuperset(combinations(c, len(c) - 1))
        ]

    @F.pandas_udf("array<string>")
    def extend_udf(tokens: pd.Series) -> pd.Series:
        return tokens.map(extend)

    return extend_udf("tokens")


def _mine_long_url_candidates(baskets_df: DataFrame, min_count: int) -> list[tuple]:
    """Find all itemsets in long URLs that may survive pruning, counting support over all examples.

    Itemsets grow one token at a time, as in Apriori. Each token must exclude a counterexample that
    the remaining tokens match; otherwise it cannot raise the confidence of the rule or any of its
    extensions. For the same reason, a rule without counterexamples is not extended.
    """
    itemsets, prev_counts, candidates = [], {}, F.col("tokens")
    while True:
        candidates_df = baskets_df.select(
            F.explode(candidates).alias("candidate"), "verdict", "is_long"
        )
        counts_df = _count_verdicts(
            candidates_df, "candidate", in_long="bool_or(is_long)"
        )
        frequent_rows = counts_df.where(
            f"in_long AND greatest(allow, block) >= {min_count}"
        ).collect()
        counts = {tuple(row.candidate.split(" ")): row for row in frequent_rows}
        seeds = set()
        for tokens, row in counts.items():
            subsets = list(filter(None, combinations(tokens, len(tokens) - 1)))
            for verdict, other in ((ALLOW, BLOCK), (BLOCK, ALLOW)):
                if row[verdict] >= min_count and all(
                    prev_counts[s][other] > row[other] for s in subsets
                ):
                    itemsets.append(tokens)
                    if row[other]:
                        seeds.add(tokens)
        if not seeds:
            return itemsets
        prev_counts, candidates = counts, _extend_itemsets(
            baskets_df.sparkSession, sorted(seeds)
        )


def _evaluate_candidates(
    examples_df: DataFrame, candidates: list[tuple]
) -> list[AssociationRule]:
    """Build a majority-verdict rule per candidate, matching against all tokens of each example."""
    ship_library(examples_df.sparkSession)
    broadcast = examples_df.sparkSession.sparkContext.broadcast(
        _InvertedIndex(candidates)
    )

    @F.pandas_udf("array<int>")
    def match_udf(tokens: pd.Series) -> pd.Series:
        return tokens.map(broadcast.value.matches)

    matched_df = examples_df.select(
        F.explode(match_udf("tokens")).alias("number"), "verdict"
    )
    rules = []
    for candidate_id, n_allowed, n_blocked in _count_verdicts(
        matched_df, "number"
    ).collect():
        support, verdict = max((n_allowed, ALLOW), (n_blocked, BLOCK))
        confidence = support / (n_allowed + n_blocked)
        rules.append(
            AssociationRule(candidates[candidate_id], verdict, support, confidence)
        )
    return rules


def _prune_redundant_rules(rules: list[AssociationRule]) -> list[AssociationRule]:
    """Keep rules with higher confidence than every more general rule for the same verdict."""
    confidences = {(rule.tokens, rule.verdict): rule.confidence for rule in rules}

    def improves_confidence(rule: AssociationRule) -> bool:
        subsets = (
            s for n in range(len(rule.tokens)) for s in combinations(rule.tokens, n)
        )
        return all(
            confidences.get((s, rule.verdict), 0) < rule.confidence for s in subsets
        )

    return list(filter(improves_confidence, rules))


def mine_rules(
    labelled_df: DataFrame, config: MiningConfig = MiningConfig()
) -> list[AssociationRule]:
    """Mine rules from ``url`` and ``verdict`` rows, sorted by descending confidence, then support.

    Rows whose verdict is neither allow nor block are ignored, and the rest are deduplicated.
    Returns an empty list if there are too few examples. All frequent tokens of a URL are used.
    """
    valid_df = labelled_df.select("url", "verdict").where(
        F.col("verdict").isin(ALLOW, BLOCK)
    )
    with temporary_tables(labelled_df.sparkSession):
        distinct_df = store(valid_df.distinct(), "labels")
        is_sampled = (
            F.pmod(F.xxhash64("url"), max(distinct_df.count(), 1)) < config.max_examples
        )
        examples_df = store(
            _parse_urls(distinct_df.where(is_sampled), "verdict").drop("host", "path"),
            "examples",
        )
        n_examples = examples_df.count()
        min_count = max(config.min_count, math.ceil(config.min_support * n_examples), 1)
        if n_examples < min_count:
            return []
        frequent_tokens = _find_frequent_tokens(examples_df, min_count)
        baskets_df = store(
            _build_baskets(examples_df, frequent_tokens, config), "baskets"
        )
        # An itemset that appears in no long URL gets all its support from the short URLs.
        short_candidates = _mine_candidates(baskets_df.where("NOT is_long"), min_count)
        rules = _evaluate_candidates(
            baskets_df,
            sorted(
                {*short_candidates, *_mine_long_url_candidates(baskets_df, min_count)}
            ),
        )
    confident_rules = [
        rule for rule in rules if rule.confidence >= config.min_confidence
    ]
    final_rules = (
        rule._replace(
            twins=tuple((alias, t) for t in rule.tokens for alias in frequent_tokens[t])
        )
        for rule in _prune_redundant_rules(confident_rules)
    )
    return sorted(
        final_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def _build_decision_column(
    spark: SparkSession,
    entries: Iterable[HostListEntry],
    rules: Sequence[AssociationRule],
) -> Column:
    ship_library(spark)
    index = _InvertedIndex([rule.tokens for rule in rules])
    tokens_by_alias = defaultdict(set)
    for alias, token in (pair for rule in rules for pair in rule.twins):
        tokens_by_alias[alias].add(token)
    broadcast = spark.sparkContext.broadcast(
        (_HostListMatcher(entries), index, rules, tokens_by_alias)
    )

    def classify(host: str, path: str, tokens: Iterable[str]) -> tuple:
        host_matcher, index, rules, tokens_by_alias = broadcast.value
        name, verdict = host_matcher.decide(host, path)
        if verdict:
            return name, verdict, None, None
        url_tokens = set(tokens)
        expanded = url_tokens.union(
            *(tokens_by_alias.get(token, ()) for token in url_tokens)
        )
        for rule in (rules[i] for i in sorted(index.matches(expanded))):
            if matched_tokens := rule.met_by(url_tokens):
                return None, rule.verdict, " & ".join(matched_tokens), rule.confidence
        return None, ALLOW, None, None

    @F.pandas_udf("rule string, verdict string, mined_rule string, confidence double")
    def classify_udf(
        hosts: pd.Series, paths: pd.Series, tokens: pd.Series
    ) -> pd.DataFrame:
        columns = ["rule", "verdict", "mined_rule", "confidence"]
        return pd.DataFrame(map(classify, hosts, paths, tokens), columns=columns)

    return classify_udf("host", "path", "tokens")


def classify_urls(
    pages_df: DataFrame,
    entries: Iterable[HostListEntry],
    rules: Sequence[AssociationRule] = (),
) -> DataFrame:
    """Add ``host``, ``path`` and ``verdict`` to rows of ``page_id`` and ``url`` in a single scan.

    The longest matching host list entry takes precedence and is reported in ``rule``. Otherwise the
    first match in ``rules`` applies and is reported in ``mined_rule`` and ``confidence``. Unmatched
    URLs are allowed, as are null URLs and those without ``://``, which get an empty host and path.
    Rows are classified independently, so duplicate rows and null ids are preserved.
    """
    decision = _build_decision_column(pages_df.sparkSession, entries, rules).alias(
        "decision"
    )
    classified_df = _parse_urls(pages_df, "page_id", "url").select("*", decision)
    return classified_df.select("page_id", "url", "host", "path", "decision.*")
