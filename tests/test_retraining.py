"""Tests for weekly model evaluation and retraining."""

from __future__ import annotations

from shiftgauge.modelling.dataset import MODEL_FEATURES
from shiftgauge.modelling.registry import ModelRegistry
from shiftgauge.operators.frames import with_columns
from shiftgauge.plans.queries import drift_triggered_retraining
from shiftgauge.plans.retraining import RunAlerts, WeeklyReview, get_latest_run_alerts
from shiftgauge.sources.scratch import materialize
from shiftgauge.sources.tables import read_tables
from tests.building import day


def make_weeks_with_anomaly(spark):
    """Build four weeks of data labelled by call volume, except week 3, labelled by hold time."""
    agent_days = spark.range(80 * 28).selectExpr(
        "id % 80 AS agent_id", "int(id DIV 80) AS n", "id"
    )
    noise = {name: f"pmod(hash(id, '{name}'), 1000) / 1000" for name in MODEL_FEATURES}
    df = with_columns(
        agent_days, metric_date=f"DATE '{day(0)}' + n", odd="n DIV 7 = 2", **noise
    )
    df = with_columns(
        df, actual="int(if(odd, rolling_avg_hold_seconds, calls_vs_baseline) > 0.5)"
    )
    return materialize(df, "weeks")


def test_review_keeps_promotes_rolls_back_and_resumes(spark, tmp_path):
    df = make_weeks_with_anomaly(spark)
    WeeklyReview(df.filter("n < 21"), ModelRegistry(spark, tmp_path)).run(RunAlerts())
    assert ModelRegistry(spark, tmp_path).serving().number == 2

    registry = ModelRegistry(spark, tmp_path)
    history = (
        WeeklyReview(df, registry).run(RunAlerts()).orderBy("week_start").collect()
    )
    assert [(row.action, row.serving_version) for row in history] == [
        ("initial", 1),
        ("kept", 1),
        ("promoted", 2),
        ("rolled_back", 1),
    ]
    assert history[2].alerts == ["accuracy_drop"]
    assert (
        registry.serving().model
        == registry.version(1).model
        != registry.version(2).model
    )


def test_monitoring_alert_triggers_retraining_once(spark, tmp_path):
    df = make_weeks_with_anomaly(spark).filter("NOT odd")
    review = WeeklyReview(df, ModelRegistry(spark, tmp_path))
    history = (
        review.run(RunAlerts(7, ("mean_score_shift",))).orderBy("week_start").collect()
    )
    assert [(row.alerts, row.rival_version) for row in history] == [
        ([], 1),
        (["mean_score_shift"], 2),
        ([], None),
    ]


def test_latest_run_alerts_include_score_shift_and_prediction_decay(spark, small):
    logs = read_tables(spark, small, ["score_runs", "past_scores", "past_predictions"])
    runs, scores, predictions = logs.values()
    decayed = with_columns(
        predictions, probability="if(metric_date > '2026-02-20', 1D - actual, actual)"
    )
    result = get_latest_run_alerts(
        runs, with_columns(scores, risk_score="99D"), decayed
    )
    assert {"mean_score_shift", "prediction_decay"} <= set(result.alerts)


def test_retraining_records_decision_for_every_week(spark, tiny):
    history = drift_triggered_retraining(spark, tiny).orderBy("week_start").collect()
    assert [row.week_start for row in history] == [day(7 * week) for week in range(5)]
    for row in history:
        if row.action == "promoted":
            assert row.alerts and row.rival_accuracy > row.champion_accuracy
