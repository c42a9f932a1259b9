"""Tests for the generic operators, using brute-force reference results and skewed keys."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shiftgauge.operators.changes import first_per_key_changes, join_changes, near, net
from shiftgauge.operators.checks import guard
from shiftgauge.operators.frames import create_small_df
from shiftgauge.operators.lookup import Lookup
from shiftgauge.operators.modes import compute_text_mode, compute_column_modes
from shiftgauge.operators.ordered import (
    add_row_number,
    add_running_totals,
    add_previous_row,
)
from shiftgauge.operators.quantiles import (
    aggregate_with_quantiles,
    compute_column_quantiles,
)
from tests.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_huge")

_RNG = random.Random(3)
ROWS = [
    (_RNG.choice(["hot"] * 6 + [None, None, "a", "b"]), index, _RNG.randint(-5, 20))
    for index in range(400)
] + [("single", 400, 1)]


@pytest.fixture
def rows(spark):
    return create_small_df(spark, ROWS, "key string, place long, amount long")


def test_running_totals_span_partitions(rows):
    expected = [
        (
            key,
            index,
            amount,
            sum(a for k, i, a in ROWS if k == key and i >= index),
            sum(a for k, _, a in ROWS if k == key),
        )
        for key, index, amount in ROWS
    ]
    assert_rows(
        add_running_totals(rows, ["key"], [F.desc("place")], ["amount"]), expected
    )


def test_previous_row_is_found_across_partitions(rows):
    expected = [
        (index, max((i for k, i, _ in ROWS if k == key and i < index), default=None))
        for key, index, _ in ROWS
    ]
    actual = add_previous_row(rows, ["key"], ["place"], ["place"])
    assert_rows(actual.select("place", "previous.place"), expected)


def test_row_numbers_are_consecutive(rows):
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[1]))
    expected = [(*row, position) for position, row in enumerate(sorted_rows, start=1)]
    assert_rows(add_row_number(rows, [F.desc("amount"), "place"], "position"), expected)
    assert_rows(add_row_number(rows.limit(0), ["place"], "position"), [])


def test_column_quantiles_are_exact_for_any_distribution(spark):
    rng = np.random.default_rng(5)
    columns = {
        "clustered": 0.5 + rng.random(501) * 1e-11,
        "wide": rng.standard_cauchy(501) * 1e9,
        "tied": rng.integers(-1, 2, 501).astype(float),
    }
    data = [(*map(float, row), None) for row in zip(*columns.values())] + [(None,) * 4]
    df = create_small_df(
        spark, data, "clustered double, wide double, tied double, void double"
    )
    probabilities = [0, 0.25, 0.333, 0.5, 1]
    actual = compute_column_quantiles(df, df.columns, probabilities)
    assert actual.keys() == columns.keys()
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-14, abs=0
        )


def test_grouped_quantiles_are_exact(rows):
    amounts_by_key = {key: [a for k, _, a in ROWS if k == key] for key, _, _ in ROWS}
    expected = [
        (key, len(values), *map(float, np.quantile(values, [0.1, 0.5])))
        for key, values in amounts_by_key.items()
    ]
    actual = aggregate_with_quantiles(
        rows, "key", "amount", {"low": 0.1, "mid": 0.5}, n="count(*)"
    )
    assert_rows(actual, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_matches_plain_join(spark, rows, how):
    lookup_df = create_small_df(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "key string, code int"
    )
    lookup = Lookup(lookup_df, "key")
    assert not lookup.is_small
    assert_rows(lookup.attach(rows, how), rows.join(lookup_df, "key", how))


def test_large_lookup_mitigates_skew_from_exact_duplicates(spark):
    ids = spark.range(0, 30_000, numPartitions=8)
    facts = ids.selectExpr("if(id % 3 = 0, 0, id % 1000) AS key")
    lookup = Lookup(spark.range(1000).selectExpr("id AS key"), "key")
    partition_counts = (
        lookup.attach(facts).groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(count for _, count in partition_counts) == 30_000
    assert max(count for _, count in partition_counts) < 7_000


def test_incremental_changes_match_full_recompute(spark):
    schema = "key long, place long, sign long"
    history = create_small_df(
        spark, [(1, 5, 1), (1, 7, 1), (2, 6, 1), (3, 1, 1), (5, 3, 1)], schema
    )
    changes = create_small_df(
        spark, [(1, 5, -1), (2, 2, 1), (3, 9, 1), (4, 8, 1), (5, 3, -1)], schema
    )
    assert_rows(
        first_per_key_changes(history, changes, "key", "place"),
        [(1, 5, -1), (1, 7, 1), (2, 6, -1), (2, 2, 1), (4, 8, 1), (5, 3, -1)],
    )

    def as_right_side(df):
        return df.withColumnRenamed("place", "partner")

    def count_self_join_pairs(df):
        active = net(df).collect()
        return Counter(
            (a.key, a.place, b.place) for a in active for b in active if a.key == b.key
        )

    expected_delta = count_self_join_pairs(history.union(changes))
    expected_delta.subtract(count_self_join_pairs(history))
    actual = join_changes(
        history, changes, as_right_side(history), as_right_side(changes), ["key"]
    )
    assert_rows(
        net(actual), [(*pair, sign) for pair, sign in expected_delta.items() if sign]
    )


def test_outlier_id_does_not_widen_history_scan(spark):
    ids = [1, *range(9000, 9100), 2**63 - 1]
    changes = create_small_df(spark, [(key,) for key in ids], "id long")
    assert_rows(near(spark.range(10_000), changes, "id"), [(key,) for key in ids[:-1]])
    assert near(spark.range(10_000), changes.limit(0), "id").isEmpty()


def test_guard_is_enforced_after_column_pruning(rows):
    with pytest.raises(PySparkException, match="negative amount"):
        guard(rows.repartition(2), "amount >= 0", "negative amount").select(
            "key"
        ).count()


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        ([None, None, None, "b" * 9000, "b" * 9000, "a"], "b" * 9000),
        (["b", "é", "b", "é", "a"], "b"),
        (["c", "B", "a"], "B"),
        ([None], None),
    ],
    ids=["clear", "tied", "all different", "none"],
)
def test_text_mode_returns_most_frequent_value(spark, texts, expected):
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    assert (
        compute_text_mode(df)
        == compute_column_modes(df, ["text"]).get("text")
        == expected
    )
