"""Tests that check reports on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import datetime

import pytest

from shiftgauge.analytics.exploration import Selection
from shiftgauge.catalog import find_query
from shiftgauge.operators.frames import with_columns, create_small_df
from shiftgauge.plans.lineage import TRACE_TABLE
from shiftgauge.plans.scoring import run_scoring
from shiftgauge.quality.profiling import profile_csv_load
from shiftgauge.scoring.rules import COMPONENT_SCORES, Weights
from shiftgauge.sources.journal import Journal
from shiftgauge.sources.tables import load_feeds
from tests.building import NOON, day, make_feed_rows, write_folder
from tests.comparing import assert_rows

FRIDAY, SATURDAY = day(4), day(5)


def write_feed_folder(path, **overrides) -> str:
    return write_folder(
        path, {name: make_feed_rows(name, rows) for name, rows in overrides.items()}
    )


@pytest.fixture(scope="module")
def ask(spark):
    return lambda name, input_dir, **options: find_query(name)(
        spark, str(input_dir), **options
    )


@pytest.fixture(scope="module")
def weekend(tmp_path_factory) -> str:
    """Write feeds for two agents, each with a baseline of two calls per day.

    Agent 1 has three calls on Friday and two on Saturday; one Saturday call has no transcript.
    Agent 2 has a label for Friday only and a single call on Saturday.
    """

    def make_arrival(days: int) -> dict:
        return {"received_at": NOON + datetime.timedelta(days)}

    return write_feed_folder(
        tmp_path_factory.mktemp("weekend"),
        agents=[{}, {"team": "Returns", "baseline_avg_acw": "?"}],
        timeoff=[{}, {"pto_balance_hours": "20"}],
        calls=[
            {"call_date": str(FRIDAY), **make_arrival(3)},
            {"call_date": str(FRIDAY), **make_arrival(5), "hold_seconds": "-1"},
            {
                "call_date": str(FRIDAY),
                **make_arrival(4),
                "duration_seconds": "1000",
                "acw_seconds": "310",
            },
            {"call_date": str(SATURDAY), **make_arrival(5)},
            {"call_date": str(SATURDAY), **make_arrival(6), "agent_id": 2},
            {"call_date": str(SATURDAY)},
        ],
        transcripts=[{"sentiment_label": "Negative"}, {}, make_arrival(8), {}, {}],
        daily_labels=[
            {"agent_id": 1, "label_date": str(FRIDAY)},
            {"agent_id": 1, "label_date": str(SATURDAY)},
            {"agent_id": 2, "label_date": str(FRIDAY)},
        ],
    )


@pytest.fixture(scope="module")
def scored(spark, weekend, tmp_path_factory) -> str:
    """Score the weekend feeds: agent 1 gets 25 + 5.71 + 8.33 + 0 (Moderate), agent 2 gets 2.81."""
    return run_scoring(spark, weekend, str(tmp_path_factory.mktemp("scored"))).root


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory) -> str:
    logs_dir = write_feed_folder(
        tmp_path_factory.mktemp("logs"), agents=[{}, {}, {}, {"site": "South"}]
    )
    predictions = [
        ("a", 1, 1, 1, 0.9),
        ("a", 2, 0, 1, 0.6),
        ("a", 3, 1, 1, 0.6),
        ("a", 4, 0, 0, 0.1),
        ("b", 1, 1, 0, 0.4),
        ("b", 2, 0, 0, 0.2),
        ("b", 3, 0, 0, 1.5),
    ]
    schema = (
        "model string, agent_id long, actual int, predicted int, probability double"
    )
    common_cols = {"metric_date": f"DATE '{FRIDAY}'", "team": "'Billing'"}
    with_columns(
        create_small_df(spark, predictions, schema), **common_cols
    ).write.parquet(f"{logs_dir}/past_predictions.parquet")
    scores = [
        (1, 1, 10.0, "Low"),
        (1, 2, 30.0, "Low"),
        (2, 1, 20.0, "Low"),
        (3, 1, 70.0, "High"),
        (3, 2, 80.0, "High"),
        (3, 3, 101.0, "High"),
    ]
    scores_df = create_small_df(
        spark,
        scores,
        "run_id long, agent_id long, risk_score double, risk_level string",
    )
    with_columns(
        scores_df, **common_cols, **dict.fromkeys(COMPONENT_SCORES, "0D")
    ).write.parquet(f"{logs_dir}/past_scores.parquet")
    return logs_dir


def test_champion_challenger(ask, logs):
    brier_scores = (0.01 + 0.36) / 2, (0.36 + 0.04) / 2
    assert_rows(ask("champion_challenger", logs), [("a", "b", 2, 1, 1, *brier_scores)])


def test_subgroup_errors(ask, logs):
    expected = [
        ("a", "role", "Associate", 4, 4, 0.5, 0.0),
        ("a", "site", "North", 3, 3, 1.0, 0.0),
    ]
    assert_rows(ask("subgroup_errors", logs), expected)


def test_score_model_comparison(ask, logs):
    expected = [
        ("a", 2, 0.75, 0.75, 0.2, -1.0, 1.0),
        ("b", 2, 0.3, 0.75, 0.45, -1.0, 0.0),
    ]
    assert_rows(ask("score_model_comparison", logs), expected)


def test_precision_recall_curve(ask, logs):
    pr_auc = 1 * 0.5 + 2 / 3 * 0.5
    expected = [
        ("a", 1, 0.9, 1, 0, 1.0, 0.5, pr_auc),
        ("a", 2, 0.6, 2, 1, 2 / 3, 1.0, pr_auc),
        ("a", 3, 0.1, 2, 2, 0.5, 1.0, pr_auc),
        ("b", 1, 0.4, 1, 0, 1.0, 1.0, 1.0),
        ("b", 2, 0.2, 1, 1, 0.5, 1.0, 1.0),
    ]
    assert_rows(ask("precision_recall_curve", logs), expected)


def test_level_transitions(ask, logs):
    expected = [(2, "Low", "Low", 1, 10.0, 20.0), (3, "Low", "High", 2, 25.0, 75.0)]
    assert_rows(ask("level_transitions", logs), expected)


def test_late_arrival_report(ask, weekend):
    expected = [(FRIDAY, 3, 1, 1, 1, 4, 4), (SATURDAY, 2, 0, 2, 0, 1, 1)]
    assert_rows(ask("late_arrival_report", weekend), expected)


def test_missing_agent_days(ask, weekend):
    assert_rows(ask("missing_agent_days", weekend), [(2, SATURDAY, 1)])


def test_outlier_calls_by_agent(ask, weekend):
    expected = [(1, 4, 1, 1, 0, 1, 0.25), (2, 1, 0, 0, 0, 0, 0.0)]
    assert_rows(ask("outlier_calls_by_agent", weekend), expected)


def test_score_lineage(spark, ask, weekend, tmp_path):
    expected = [
        (1, SATURDAY, 41.9, FRIDAY, 0, 4, 1, 1, []),
        (2, FRIDAY, 2.81, FRIDAY, 1, 0, 0, 0, ["baseline_avg_acw"]),
    ]
    assert_rows(ask("score_lineage_job", weekend, output_dir=tmp_path), expected)
    context_lineage = [
        (agent_id, name, agent_id)
        for agent_id in (1, 2)
        for name in ("agents", "timeoff")
    ]
    call_lineage = [
        (1, name, row_no)
        for name in ("calls", "transcripts")
        for row_no in (1, 2, 3, 4)
    ]
    assert_rows(
        Journal(spark, tmp_path).latest.table(TRACE_TABLE),
        context_lineage + call_lineage,
    )


def test_weekend_load(ask, scored):
    expected = [
        ("Billing", False, 1, 3, 1.5, 1 / 3),
        ("Billing", True, 1, 1, 0.5, 0.0),
        ("Returns", False, 1, 0, 0.0, None),
    ]
    assert_rows(ask("weekend_load", scored), expected)


def test_feature_coverage(ask, scored):
    expected = [
        ("team", "Billing", 2, 1, 2, FRIDAY, SATURDAY, 0),
        ("team", "Returns", 1, 1, 1, FRIDAY, FRIDAY, 1),
        ("all", "", 3, 2, 2, FRIDAY, SATURDAY, 1),
    ]
    assert_rows(ask("feature_coverage", scored), expected)


def test_score_factor_breakdown(ask, scored):
    expected = [
        (1, "calls_vs_baseline", "workload_score", 1.0, 62.5, 25.0),
        (1, "acw_vs_baseline", "efficiency_friction_score", 1.35, 100.0, 5.0),
        (1, "duration_vs_baseline", "efficiency_friction_score", 1.25, 500 / 7, 25 / 7),
        (1, "rolling_negative_call_rate", "tone_score", 1 / 6, 100.0, 25 / 3),
        (2, "pto_balance_hours", "recovery_context_score", 20.0, 75.0, 2.8125),
    ]
    factors_df = ask("score_factor_breakdown", scored)
    assert factors_df.count() == 24
    assert_rows(factors_df.filter("points > 0"), expected)


def test_agent_ratio_history(ask, scored):
    expected = [
        (1, FRIDAY, "calls_vs_baseline", 1.5, 0.75, True),
        (1, FRIDAY, "acw_vs_baseline", 1.7, 0.85, True),
        (1, FRIDAY, "duration_vs_baseline", 1.5, 0.75, True),
    ]
    selection = Selection(levels=["Moderate"], end_date=FRIDAY)
    assert_rows(ask("agent_ratio_history", scored, selection=selection), expected)
    assert ask("agent_ratio_history", scored).count() == 9


def test_filter_choices(ask, scored):
    agent1_stats = (1, FRIDAY, SATURDAY)
    agent2_stats = (1, FRIDAY, FRIDAY)
    teams = [("team", "Billing", *agent1_stats), ("team", "Returns", *agent2_stats)]
    levels = [("level", "Moderate", *agent1_stats), ("level", "Low", *agent2_stats)]
    assert_rows(ask("filter_choices", scored), teams + levels)


def test_baseline_trends(ask, scored):
    expected = [
        (FRIDAY, "calls_vs_baseline", 0.75, -0.25),
        (FRIDAY, "acw_vs_baseline", 0.85, -0.15),
        (FRIDAY, "duration_vs_baseline", 0.75, -0.25),
        (SATURDAY, "calls_vs_baseline", 1.0, 0.0),
        (SATURDAY, "acw_vs_baseline", 1.35, 0.35),
        (SATURDAY, "duration_vs_baseline", 1.25, 0.25),
    ]
    assert_rows(ask("baseline_trends", scored), expected)


def test_reports_use_published_scoring_settings(spark, ask, weekend, tmp_path):
    run_scoring(
        spark, weekend, str(tmp_path), window=1, weights=Weights(0.2, 0, 0, 0.8)
    )
    scores = [(1, 0.0), (2, 15.0)]
    assert_rows(ask("score_search", tmp_path).select("agent_id", "risk_score"), scores)
    assert_rows(
        ask("review_pages_job", tmp_path).select("agent_id", "risk_score"), scores
    )
    assert_rows(
        ask("score_factor_breakdown", tmp_path).groupBy("agent_id").sum("points"),
        scores,
    )
    assert_rows(
        ask("agent_component_profile", tmp_path)
        .groupBy("agent_id")
        .sum("contribution"),
        scores,
    )
    assert_rows(
        ask("window_scenarios", tmp_path, windows=[1]).select("agent_id", "risk_score"),
        scores,
    )
    assert_rows(
        ask("team_box_stats", tmp_path).select("median_score"), [(0.0,), (15.0,)]
    )
    assert_rows(
        ask("small_group_summary", tmp_path, min_group_size=2),
        [("", "", True, 2, 7.5, 0.0)],
    )
    assert (
        ask("risk_distribution", tmp_path)
        .filter("risk_level = 'Low'")
        .first()
        .agent_count
        == 2
    )
    assert ask("filter_choices", tmp_path).filter("choice = 'Moderate'").isEmpty()
    assert ask("weight_scenarios", tmp_path).filter("default_level != 'Low'").isEmpty()
    assert (
        ask("score_explanations", tmp_path)
        .filter("explanation NOT LIKE 'Low%'")
        .isEmpty()
    )
    assert (
        ask("agent_day_features", tmp_path)
        .filter("rolling_call_count != call_count")
        .isEmpty()
    )


def test_target_violations(ask, tmp_path):
    labels = [
        (1, 0, "0"),
        (2, 0, "1"),
        (9, 0, "1"),
        (1, 1, "0"),
        (1, 1, "1"),
        (2, 1, "2"),
    ]
    rows = [
        {
            "agent_id": agent_id,
            "label_date": str(day(offset)),
            "synthetic_stress_label": label,
        }
        for agent_id, offset, label in labels
    ]
    expected = [
        (day(0), 2, 0, 1, 1, 0, 0, 0, True),
        (day(1), 3, 1, 1, 1, 1, 1, 1, False),
    ]
    assert_rows(
        ask(
            "target_violations",
            write_feed_folder(tmp_path, agents=[{}, {}], daily_labels=rows),
        ),
        expected,
    )


def test_duplicate_keys_and_unmatched_pairs(ask, tmp_path):
    input_dir = write_feed_folder(
        tmp_path,
        agents=[{}, {"agent_id": 1, "baseline_calls_per_day": " 2.0"}],
        timeoff=[{}],
        calls=[{}, {"call_id": 1}, {"call_id": 0}],
        transcripts=[{}, {"call_id": 7}],
        daily_labels=[{}, {"agent_id": 1, "synthetic_stress_label": "1"}],
    )
    duplicates = [
        ("agents", "agent_id", "1", 2, 1, 1, 2),
        ("calls", "call_id", "1", 2, 2, 1, 2),
        ("daily_labels", "agent_id+label_date", "1+2026-03-02", 2, 2, 1, 2),
    ]
    assert_rows(ask("repeated_keys", input_dir), duplicates)
    unmatched = [(1, 2, "calls", 1, True, True), (7, 2, "transcripts", 1, False, True)]
    assert_rows(ask("unmatched_pairs", input_dir), unmatched)


def test_band_audits(ask, tmp_path):
    sentiments = [
        ("-0.5", "Negative"),
        ("-0.9", "Neutral"),
        ("0.1", "Neutral"),
        ("2", "Positive"),
    ]
    input_dir = write_feed_folder(
        tmp_path,
        transcripts=[
            {"sentiment_score": score, "sentiment_label": label}
            for score, label in sentiments
        ],
        daily_labels=[
            {"latent_pressure_score": "0.39"},
            {"latent_pressure_score": "0.4"},
            {"latent_pressure_score": "0.65", "pressure_band": "?"},
        ],
    )
    bands_df = ask("tone_band_audit", input_dir)
    nonzero_counts = [
        ("Negative", "Negative", 1, 0.5),
        ("Negative", "Neutral", 1, 0.5),
        ("Neutral", "Neutral", 1, 1.0),
    ]
    assert_rows(bands_df.filter("row_count > 0"), nonzero_counts)
    assert (bands_df.count(), bands_df.filter("band_share IS NULL").count()) == (9, 3)
    mismatches = [
        (2, 2, day(0), "Elevated", 0, True, False),
        (3, 3, day(0), "High", 1, False, True),
    ]
    assert_rows(ask("pressure_band_audit", input_dir), mismatches)


def test_load_profile(spark, tmp_path):
    header = (
        "transcript_id,call_id,transcript_text,"
        "sentiment_label,sentiment_score,negative_keyword_count"
    )
    (tmp_path / "transcripts.csv").write_text(
        f'{header}\n1,10,"a,\n🙂", N/A,N/A,0\n2,200,\n', "utf-8"
    )
    profile_df = profile_csv_load(load_feeds(spark, tmp_path, ["transcripts"]))
    column_stats = [(0, 2), (0, 5), (1, 4), (1, 4), (2, 0), (1, 1)]
    assert_rows(
        profile_df,
        [
            ("transcripts", name, 2, *stats)
            for name, stats in zip(header.split(","), column_stats)
        ],
    )
