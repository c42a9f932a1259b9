"""Tests for URL allow/block lists and association rule mining. All sites are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

from pyspark.sql import functions as F

from shiftgauge.llm.queries import URL_LIST, url_verdicts
from shiftgauge.llm.url_rules import (
    AssociationRule,
    HostListEntry,
    MiningConfig,
    classify_urls,
    mine_rules,
)
from shiftgauge.operators.frames import create_small_df
from tests.llm.corpora import count_row_occurrences, make_sentence


def pages(spark, urls):
    df = create_small_df(spark, enumerate(urls), "page_id bigint, url string")
    return df.withColumns(
        dict.fromkeys(["host", "tokens", "verdict", "rule"], F.lit(0))
    )


def labels(spark, rows):
    return create_small_df(spark, rows, "url string, verdict string")


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate (url, verdict) pairs in which only one site and section combination is blocked."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        site = rng.choice(["shop", "news", "wiki"])
        section = rng.choice(["deals", "help"])
        verdict = "block" if (site, section) == ("shop", "deals") else "allow"
        rows.append((f"https://{site}.example.org/{section}/{i}", verdict))
    return rows


def test_longest_matching_entry_takes_precedence(spark):
    expected = {
        "http://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "://É.net#/es/": ("É.net", "", None, "allow"),
        "http://"
        + "a." * 50_000
        + "net/es/\n": ("a." * 50_000 + "net", "/es/\n", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = pages(spark, expected)
    classified_df = classify_urls(
        pages_df.union(pages_df.withColumn("page_id", F.lit(None))), URL_LIST
    )
    expected_counts = Counter({(url, *outcome): 2 for url, outcome in expected.items()})
    assert (
        count_row_occurrences(classified_df, "url", "host", "path", "rule", "verdict")
        == expected_counts
    )


def test_ties_resolve_to_block_and_host_list_overrides_mined_rules(spark):
    entries = [
        HostListEntry("allow", "org"),
        HostListEntry("block", "org"),
        HostListEntry("allow", "com"),
    ]
    rules = [AssociationRule(("path:x",), "block", 10, 1.0)]
    classified_df = classify_urls(
        pages(spark, ["h://a.org/", "h://a.com/x", "h://a.net/x"]), entries, rules
    )
    assert set(
        count_row_occurrences(classified_df, "page_id", "verdict", "mined_rule")
    ) == {
        (0, "block", None),
        (1, "allow", None),
        (2, "block", "path:x"),
    }


def test_mined_token_combination_generalizes_to_unseen_urls(spark):
    training = make_labelled_urls(1, 400)
    held_out = make_labelled_urls(2, 200)
    rules = mine_rules(
        labels(spark, [*training, *training, (None, "block"), ("h://a/", None)])
    )
    blocked_count = sum(verdict == "block" for _, verdict in training)
    block_rules = [rule for rule in rules if rule.verdict == "block"]
    assert block_rules == [
        AssociationRule(("host:shop", "path:deals"), "block", blocked_count, 1.0)
    ]
    assert {rule.tokens for rule in rules[:3]} == {
        ("host:news",),
        ("host:wiki",),
        ("path:help",),
    }
    classified_df = classify_urls(pages(spark, [url for url, _ in held_out]), [], rules)
    assert count_row_occurrences(classified_df, "url", "verdict") == Counter(held_out)


def test_rule_count_and_sample_size_are_bounded_with_many_frequent_tokens(spark):
    long_path = make_sentence(1, 60).replace(" ", "/")
    rows = [(f"h://spam.example/{long_path}/{n}", "block") for n in range(300)]
    rules = mine_rules(
        labels(spark, rows + make_labelled_urls(1, 600)), MiningConfig(max_examples=300)
    )
    assert 0 < len(rules) < 20
    assert 50 < max(rule.support for rule in rules if rule.verdict == "block") < 150


def test_always_cooccurring_tokens_each_produce_single_token_rule(spark):
    rows = [(f"h:///{'/'.join('abcdefghijkl')}/{n}", "block") for n in range(20)]
    rules = mine_rules(labels(spark, rows + make_labelled_urls(1, 100)))
    classified_df = classify_urls(
        pages(spark, [f"h:///{word}" for word in "abcdefghijkl"]), [], rules
    )
    assert set(count_row_occurrences(classified_df, "verdict", "mined_rule")) == {
        ("block", f"path:{word}") for word in "abcdefghijkl"
    }


def test_finds_jointly_predictive_tokens_in_long_urls(spark):
    rows = []
    for site, section, i in product(["shop", "wiki"], ["x", "y"], range(20)):
        verdict = "block" if (site == "shop") == (section == "x") else "allow"
        rows.append((f"h://a.b.c.d.e.f.g.h.{site}/{section}/{i}", verdict))
    assert set(mine_rules(labels(spark, rows))) == {
        AssociationRule(("host:shop", "path:x"), "block", 20, 1.0),
        AssociationRule(("host:shop", "path:y"), "allow", 20, 1.0),
        AssociationRule(("host:wiki", "path:x"), "allow", 20, 1.0),
        AssociationRule(("host:wiki", "path:y"), "block", 20, 1.0),
    }


def test_mined_rules_match_exhaustive_search_for_short_and_long_urls(spark):
    rng = random.Random(4)
    rows = []
    counts = Counter()
    for i in range(300):
        words = sorted(rng.sample("abcdefghijkl", rng.randint(3, 11)))
        verdict = "block" if {*"abc"} <= {*words} or rng.random() < 0.1 else "allow"
        rows.append((f"h:///{'/'.join(words)}/{i}", verdict))
        tokens = [f"path:{word}" for word in words]
        counts.update(
            (itemset, verdict)
            for n in range(1, 12)
            for itemset in combinations(tokens, n)
        )
    confidences = {
        (itemset, verdict): count
        / (counts[itemset, "allow"] + counts[itemset, "block"])
        for (itemset, verdict), count in counts.items()
    }
    expected = {
        AssociationRule(itemset, verdict, counts[itemset, verdict], confidence)
        for (itemset, verdict), confidence in confidences.items()
        if counts[itemset, verdict] >= 10 and confidence >= 0.95
        if all(
            confidences[subset, verdict] < confidence
            for n in range(1, len(itemset))
            for subset in combinations(itemset, n)
        )
    }
    assert expected and set(mine_rules(labels(spark, rows))) == expected


def test_empty_or_low_support_input_produces_no_rules(spark):
    assert mine_rules(labels(spark, [])) == []
    assert mine_rules(labels(spark, [(f"h://{n}/", "block") for n in range(20)])) == []
    assert classify_urls(pages(spark, []), URL_LIST).count() == 0


def test_every_page_gets_a_verdict(spark, small):
    verdicts = url_verdicts(spark, small).collect()
    assert len(verdicts) == spark.read.parquet(f"{small}/pages.parquet").count()
    assert {row.verdict for row in verdicts if row.rule is None} == {"allow", "block"}
