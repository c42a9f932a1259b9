"""Check that approximate results stay within their stated error bounds of the exact values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from shiftgauge.analytics.queries import approx_team_quantiles
from shiftgauge.evaluation.comparison import bootstrap_accuracy
from shiftgauge.evaluation.predictions import usable
from shiftgauge.evaluation.queries import accuracy_intervals, approx_roc_auc
from shiftgauge.evaluation.ranking import weekly_auc_estimates
from shiftgauge.quality.profiling import estimate_distinct_counts
from shiftgauge.quality.queries import approx_distinct_counts, approx_iqr_outliers
from shiftgauge.sources.tables import read_table
from tests.comparing import assert_rows, run_reference_sql


@pytest.fixture(params=["small", "messy"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_near_rank(
    estimate: float, values: pd.Series, probability: float, relative_error: float
) -> bool:
    sorted_values = np.sort(values)
    count = len(values)
    min_rank = max(math.floor((probability - relative_error) * count), 1)
    max_rank = min(math.ceil((probability + relative_error) * count) + 1, count)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def pairwise_auc(predictions: pd.DataFrame) -> float | None:
    positive, negative = (
        predictions.probability[predictions.actual == label].to_numpy()
        for label in (1, 0)
    )
    if not len(positive) or not len(negative):
        return None
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_approx_iqr_outliers_on_raw_feeds(spark, folder):
    rows = approx_iqr_outliers(spark, folder).collect()
    tables = {
        name: run_reference_sql(folder, f"read_{name}")
        for name in {row.table_name for row in rows}
    }
    assert len(rows) == 12
    for row in rows:
        values = tables[row.table_name][row.column_name].dropna()
        assert row.value_count == len(values)
        assert is_near_rank(row.q1, values, 0.25, 0.001)
        assert is_near_rank(row.q3, values, 0.75, 0.001)
        assert row.upper_bound == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        in_bounds = values.between(row.lower_bound - 1e-9, row.upper_bound + 1e-9)
        assert row.outlier_count == (~in_bounds).sum()


def test_team_quantiles(spark, folder):
    calls = run_reference_sql(folder, "clean_calls").merge(
        run_reference_sql(folder, "clean_agents"), on="agent_id"
    )
    rows = approx_team_quantiles(spark, folder).collect()
    assert len(rows) == 3 * calls.team.nunique()
    for row in rows:
        values = calls[calls.team == row.team][row.measure]
        assert row.call_count == len(values)
        for estimate, probability in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert is_near_rank(estimate, values, probability, 0.002)


def test_low_cardinality_distinct_counts_are_exact(spark, folder):
    calls = run_reference_sql(folder, "read_calls").dropna(subset="call_date")
    expected = [
        (str(label), len(group), group.agent_id.nunique(), group.call_id.nunique())
        for label, group in [*calls.groupby("call_date"), ("all", calls)]
    ]
    assert_rows(approx_distinct_counts(spark, folder), expected)


def test_high_cardinality_distinct_counts_ignore_duplicates(spark):
    calls = spark.range(1, 300_001).selectExpr(
        "id AS call_id",
        "id % 70000 + 1 AS agent_id",
        "concat('2026030', id % 3 + 1) AS call_date",
    )
    counts_df = estimate_distinct_counts(calls).drop("row_count")
    overall = counts_df.where("day_label = 'all'").first()
    assert overall[1:] == pytest.approx((70_000, 300_000), rel=0.05)
    assert_rows(
        estimate_distinct_counts(calls.union(calls).repartition(3)).drop("row_count"),
        counts_df,
    )
    assert_rows(estimate_distinct_counts(calls.limit(0)), [("all", 0, 0, 0)])


def test_weekly_auc(spark, small):
    predictions = run_reference_sql(small, "usable_predictions")
    predictions["week"] = [
        day - pd.Timedelta(days=day.weekday()) for day in predictions.metric_date
    ]
    weekly_groups = dict(list(predictions.groupby(["model", "week"])))
    rows = approx_roc_auc(spark, small).collect()
    assert len(rows) == len(weekly_groups)
    for row in rows:
        group = weekly_groups[row.model, row.week_start]
        assert row.positive_rows == group.actual.sum() == len(group) - row.negative_rows
        assert row.approx_auc == pytest.approx(pairwise_auc(group), abs=0.005)


def test_weekly_auc_of_tightly_clustered_probabilities(spark):
    predictions = spark.range(9000).selectExpr(
        "'m' AS model",
        "DATE '2026-03-02' AS metric_date",
        "int(id % 5 = 0) AS actual",
        "0.5 + 1e-12 * (pmod(hash(id), 5000) + 1500 * actual) AS probability",
    )
    estimate = weekly_auc_estimates(predictions).first().approx_auc
    assert estimate == pytest.approx(pairwise_auc(predictions.toPandas()), abs=0.005)


def test_bootstrap_matches_clustered_standard_error(spark, small):
    predictions = run_reference_sql(small, "usable_predictions")
    predictions["hit"] = predictions.actual == predictions.predicted
    intervals = accuracy_intervals(spark, small)
    for row in intervals.collect():
        agent_stats = (
            predictions[predictions.model == row.model]
            .groupby("agent_id")
            .hit.agg(["sum", "size"])
        )
        assert (row.agent_count, row.row_count) == (
            len(agent_stats),
            agent_stats["size"].sum(),
        )
        assert row.accuracy == pytest.approx(agent_stats["sum"].sum() / row.row_count)
        assert 0 <= row.lower_bound <= row.upper_bound <= 1
        std_error = (
            np.linalg.norm(agent_stats["sum"] - row.accuracy * agent_stats["size"])
            / row.row_count
        )
        if len(agent_stats) >= 30:
            assert row.lower_bound == pytest.approx(
                row.accuracy - 1.96 * std_error, abs=std_error
            )
            assert row.upper_bound == pytest.approx(
                row.accuracy + 1.96 * std_error, abs=std_error
            )
    repartitioned_df = usable(read_table(spark, small, "past_predictions")).repartition(
        5
    )
    assert_rows(bootstrap_accuracy(repartitioned_df), intervals)


def test_bootstrap_with_single_agent(spark):
    predictions = spark.range(4).selectExpr(
        "'m' AS model", "1L AS agent_id", "1 AS actual", "int(id > 0) AS predicted"
    )
    assert_rows(bootstrap_accuracy(predictions), [("m", 1, 4, 0.75, 0.75, 0.75)])
