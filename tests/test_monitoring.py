"""Tests for baselines, alerts and the run store."""

from __future__ import annotations

import datetime
import hashlib
import json
import shutil

import pytest

from shiftgauge.errors import DataError
from shiftgauge.monitoring.drift import Thresholds, compute_weekly_drift
from shiftgauge.monitoring.health import evaluate_health_checks, evaluate_runs
from shiftgauge.monitoring.queries import stored_run_audit
from shiftgauge.monitoring.store import RunStore
from shiftgauge.operators.frames import with_columns, create_small_df
from shiftgauge.scoring.outputs import REDUCED_COLUMNS, REQUIRED_COLUMNS
from shiftgauge.scoring.rules import SCORE_COLUMNS
from shiftgauge.sources.journal import Journal
from tests.building import NOON, day
from tests.comparing import assert_rows

# Maps each run column to its data type and a valid default value.
RUN = {
    "run_version": ("string", "v1"),
    "created_at": ("timestamp", NOON),
    "quality_status": ("string", "passed"),
    "dataset_fingerprint": ("string", "0" * 64),
    "best_model": ("string", "m"),
    "model_names": ("array<string>", ["m"]),
    "overlapping_agents": ("long", 0),
    "feature_columns": (
        "array<string>",
        [None, *REQUIRED_COLUMNS["agent_day_features"]],
    ),
    "score_columns": ("array<string>", REQUIRED_COLUMNS["risk_scores"]),
    "initialize_baseline": ("boolean", True),
    "baseline_json": ("string", None),
}


def make_runs_with_scores(spark, *overrides):
    """Build one run per override dict, each with the same two Low scores of 20."""
    defaults = {name: value for name, (_, value) in RUN.items()}
    rows = [
        (run_id, *(defaults | override).values())
        for run_id, override in enumerate(overrides)
    ]
    schema = ", ".join(
        ["run_id long", *(f"{name} {dtype}" for name, (dtype, _) in RUN.items())]
    )
    runs = create_small_df(spark, rows, schema)
    scores = with_columns(
        runs.selectExpr(
            "run_id", "explode(array(1L, 2L)) AS agent_id", "'Made Up' AS name"
        ),
        metric_date=f"DATE '{day(0)}'",
        risk_level="'Low'",
        **dict.fromkeys(SCORE_COLUMNS, "20D"),
    )
    return runs, scores


def baseline(mean, low_share=1) -> str:
    schema = {
        table: {
            "columns_sha256": hashlib.sha256(
                "\n".join(sorted(columns)).encode()
            ).hexdigest()
        }
        for table, columns in REQUIRED_COLUMNS.items()
    }
    distribution = {
        "mean": mean,
        "risk_level_shares": {"Low": low_share, "High": "many"},
    }
    return json.dumps({"schema": schema, "score_distribution": distribution})


def test_baseline_parsing_is_strict_and_thresholds_are_exclusive(spark):
    all_alerts = ["schema_changed", "mean_score_shift", "risk_level_share_shift"]
    expected = {
        None: ("created", []),
        baseline(10, 0.8): ("compared", []),
        baseline(9.999999, 0.799999): ("compared", all_alerts[1:]),
        '{"schema": {}, "score_distribution": {"mean": 4e1}}': ("compared", all_alerts),
        baseline("20"): ("unreadable", None),
        baseline(True): ("unreadable", None),
        baseline(20) + " trailing": ("unreadable", None),
        baseline(20) + ", null": ("unreadable", None),
        baseline(20) + "]": ("unreadable", None),
        baseline(20) + "] junk": ("unreadable", None),
        baseline(20).replace('"', "'"): ("unreadable", None),
        '{"schema": 1, "score_distribution": {"mean": 99}, '
        + baseline(20)[1:]: ("compared", []),
        '{"schema": "{}", "score_distribution": {"mean": 20}}': ("unreadable", None),
        json.dumps(baseline(20)): ("unreadable", None),
        baseline(20)[:-1]: ("unreadable", None),
        f"[{baseline(20)}]": ("unreadable", None),
        '{"schema": [], "score_distribution": {"mean": 20}}': ("unreadable", None),
        "": ("unreadable", None),
    }
    result = evaluate_runs(
        *make_runs_with_scores(spark, *({"baseline_json": text} for text in expected))
    )
    actual = result.select("baseline_json", "baseline_status", "alerts").collect()
    assert {text: (status, alerts) for text, status, alerts in actual} == expected
    with pytest.raises(ValueError, match="non-negative"):
        Thresholds(mean_delta=-1)


def test_run_outcome_and_health_status(spark):
    cases = [
        ({"initialize_baseline": None}, "bad_baseline", None),
        ({"dataset_fingerprint": "0" * 64 + "\n"}, "bad_manifest", None),
        ({"model_names": [None]}, "bad_manifest", None),
        ({"run_version": "a\N{NO-BREAK SPACE}b"}, "bad_manifest", None),
        ({"run_version": "x" * 101}, "bad_manifest", None),
        ({"quality_status": None}, "stored", "healthy"),
        ({"run_version": "\tv1 "}, "version_reused", None),
        ({"run_version": "V1", "overlapping_agents": None}, "stored", "review"),
        ({"run_version": "🙂" * 100, "quality_status": "failed"}, "stored", "review"),
        ({"run_version": "v2", "feature_columns": None}, "stored", "review"),
    ]
    result = evaluate_runs(
        *make_runs_with_scores(spark, *(override for override, _, _ in cases))
    )
    expected = [(run_id, *statuses) for run_id, (_, *statuses) in enumerate(cases)]
    assert_rows(result.select("run_id", "outcome", "health"), expected)


def test_health_checks_fail_independently(spark):
    overrides = [
        {},
        {"quality_status": "failed"},
        {"overlapping_agents": 1},
        {"score_columns": ["team"]},
        {},
        {},
    ]
    runs, scores = make_runs_with_scores(spark, *overrides)
    scores = with_columns(
        scores,
        agent_id="if(run_id = 4, 1, agent_id)",
        tone_score="if(run_id = 5, 101, 0D)",
    )
    check_names = (
        "quality_not_failed no_split_overlap required_columns_present "
        "one_row_per_agent scores_in_range"
    )
    failed_checks = (
        evaluate_health_checks(runs, scores).filter("NOT passed").drop("passed")
    )
    assert_rows(failed_checks, list(enumerate(check_names.split(), start=1)))


def test_run_store_writes_are_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    runs, scores = make_runs_with_scores(spark, {}, {"run_version": "v2"})

    def interrupt_commit(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Journal, "_commit_file", interrupt_commit)
        RunStore(spark, tmp_path).offer(runs, scores)
    with pytest.raises(DataError, match="no run"):
        RunStore(spark, tmp_path).scores()
    assert not (tmp_path / "baseline.json").exists()

    RunStore(spark, tmp_path).offer(runs.filter("run_id = 0"), scores)
    baseline_json = (tmp_path / "baseline.json").read_text()
    store = RunStore(spark, tmp_path)
    retry_result = store.offer(runs, with_columns(scores, risk_score="30D"))
    assert_rows(
        retry_result.select("run_id", "outcome"), [(0, "version_reused"), (1, "stored")]
    )
    assert store.scores().columns == ["run_version", *REDUCED_COLUMNS]
    stored_scores = store.scores().select("run_version", "risk_score")
    assert_rows(stored_scores, [("v1", 20.0), ("v2", 30.0)] * 2)
    assert store.runs().count() == store.models().count() == 2
    assert (tmp_path / "baseline.json").read_text() == baseline_json

    result = evaluate_runs(
        *make_runs_with_scores(spark, {"baseline_json": baseline_json})
    ).first()
    report = json.loads(result.health_report)
    assert (report["baseline_status"], report["status"]) == ("compared", "healthy")
    assert len(report["checks"]) == 5
    assert report["comparison"]["share_deltas"] == {"Low": 0, "Moderate": 0, "High": 0}


def test_audit_is_read_only_and_detects_missing_files(spark, tiny, tmp_path):
    dirs_to_delete = {
        "whole": [],
        "unscored": ["scores"],
        "unlisted": ["runs"],
        "gone": [""],
    }
    for version in dirs_to_delete:
        RunStore(spark, tmp_path).offer(
            *make_runs_with_scores(spark, {"run_version": version})
        )
    for entry, names in zip(Journal(spark, tmp_path).entries, dirs_to_delete.values()):
        for name in names:
            shutil.rmtree(entry.path(name))
    paths_before = sorted(tmp_path.rglob("*"))
    audit = stored_run_audit(spark, tiny, tmp_path).select("run_version", "is_whole")
    assert_rows(
        audit,
        [("whole", True), ("unscored", False), ("unlisted", False), (None, False)],
    )
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_weekly_drift_is_empty_for_single_week(spark):
    df = create_small_df(
        spark, [(day(0), 1.0), (day(6), 2.0)], "metric_date date, x double"
    )
    assert compute_weekly_drift(df, ["x"]).isEmpty()


def test_weekly_drift_treats_mistyped_year_as_regular_week(spark):
    rows = [(datetime.date(26, 3, 2), 1.0), (day(0), 1.0), (day(1), 2.0)]
    drift = compute_weekly_drift(
        create_small_df(spark, rows, "metric_date date, x double"), ["x"]
    )
    assert_rows(drift.select("week_start", "ks_distance"), [(day(0), 0.5)])
