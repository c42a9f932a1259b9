"""End-to-end tests that run the jobs through the CLI."""

from __future__ import annotations

import json
import shutil
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shiftgauge.analytics.exploration import Selection
from shiftgauge.catalog import find_query
from shiftgauge.cli import main
from shiftgauge.errors import DataError
from shiftgauge.features.inputs import load_features
from shiftgauge.monitoring.store import RunStore
from shiftgauge.plain_sql import load_statement
from shiftgauge.plans.dashboard import open_dashboard, open_model_pages
from shiftgauge.plans.preprocess import run_preprocess
from shiftgauge.plans.queries import evidence_documents, model_page_job, training_job
from shiftgauge.quality.cleaning import CleanFeeds
from shiftgauge.schema import FEEDS
from shiftgauge.sources.csv_files import read_csv
from shiftgauge.sources.journal import Journal
from shiftgauge.sources.scratch import scratch_path
from tests.building import make_feed_rows, write_folder
from tests.comparing import assert_matches_sql, assert_rows, run_reference_sql


def run(command: str) -> int:
    return main(command.split())


@pytest.fixture(scope="module")
def release(spark, messy, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("release")
    assert run(f"release --input {messy} --output {root} --run-version first") == 0
    return root


def test_receipt_records_run_metrics_and_status(release, messy):
    receipt = json.loads((release / "receipt.json").read_text())
    assert receipt["amounts"] == dict(
        run_reference_sql(messy, "release_job").to_numpy()
    )
    assert (receipt["run_version"], receipt["health_status"]) == ("first", "healthy")


def test_scores_are_written_in_descending_order(spark, release, messy):
    entry = Journal(spark, release / "scored").latest
    actual = pq.read_table(entry.path("risk_scores")).to_pandas()
    expected = run_reference_sql(messy, "scoring_job").sort_values(
        ["risk_score", "agent_id"], ascending=[False, True]
    )
    assert actual[expected.columns].to_numpy().tolist() == expected.to_numpy().tolist()


def test_non_empty_output_dir_is_rejected_and_unchanged(release, messy, capsys):
    paths_before = sorted(release.rglob("*"))
    assert run(f"release --input {messy} --output {release} --run-version second") == 1
    assert "not empty" in capsys.readouterr().err
    assert sorted(release.rglob("*")) == paths_before


def test_standalone_training_matches_published_metrics_and_predictions(
    spark, release, messy, tmp_path
):
    result = training_job(spark, messy)
    training_entry = Journal(spark, release / "models").latest
    common_columns = [
        "model",
        "balanced_accuracy",
        "f1",
        "roc_auc",
        "brier_score",
        "is_best",
    ]
    assert_rows(
        result.select(common_columns),
        training_entry.table("model_metrics").select(common_columns),
    )
    prior = result.where("model = 'dummy_prior'").first()
    assert (prior.balanced_accuracy, prior.roc_auc, prior.overlapping_agents) == (
        0.5,
        0.5,
        0,
    )

    shutil.copytree(
        training_entry.path("test_predictions"), tmp_path / "past_predictions.parquet"
    )
    ranking_sql = (
        f"SELECT {', '.join(common_columns)} FROM ({load_statement('model_ranking')})"
    )
    assert_matches_sql(result.select(common_columns), tmp_path, ranking_sql)


def test_operate_stores_each_run_version_once(
    spark, release, tmp_path, capsys, monkeypatch
):
    input_args = " ".join(
        f"--{name} {release / name}" for name in ("processed", "scored", "models")
    )

    def run_operate(options: str) -> int:
        return run(
            f"operate {input_args} --store {tmp_path}/store --output {tmp_path}/ops {options}"
        )

    assert run_operate("--run-version a") == 1
    assert "baseline" in capsys.readouterr().err
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(
            RunStore,
            "_create_baseline",
            lambda *_: sys.exit("stopped after the commit"),
        )
        run_operate("--run-version a --initialize-baseline")
    assert not (tmp_path / "ops").exists()
    assert run_operate("--run-version a --initialize-baseline") == 0
    assert run_operate("--run-version a") == 1
    assert "taken" in capsys.readouterr().err
    assert run_operate("--run-version b") == 0

    report = Journal(spark, tmp_path / "ops").latest.document("health_report.json")
    assert (report["baseline_status"], report["status"]) == ("compared", "healthy")
    store = RunStore(spark, tmp_path / "store")
    assert_rows(store.runs().select("run_version"), [("a",), ("b",)])
    stored_run = store.runs().where("run_version = 'b'").first()
    assert all(
        report[name] == stored_run[name]
        for name in ("run_id", "run_version", "stored_rows")
    )
    for (metrics_json,) in store.models().select("metrics_json").collect():
        assert metrics_json == json.dumps(
            json.loads(metrics_json), sort_keys=True, separators=(",", ":")
        )


def test_dashboard_pages(spark, release):
    dashboard = open_dashboard(
        spark, release / "processed", release / "scored", release / "models"
    )
    assert dashboard.review_table(Selection()).count() == dashboard.scores.count()
    assert dashboard.agent_page(1, Selection())["components"].count() == 4
    published_row = dashboard.scores.where("agent_id = 1").first()
    for table in (
        dashboard.agent_page(1)["score"],
        dashboard.overview_page()["review"],
        dashboard.review_table(),
    ):
        page_row = table.where("agent_id = 1").first()
        assert (page_row.risk_score, page_row.explanation) == (
            published_row.risk_score,
            published_row.explanation,
        )
    assert dashboard.quality_page()["relationships"].count() == 7
    assert dashboard.model_page("random_forest")["model_metrics"].first().is_best
    with pytest.raises(DataError, match="no evaluated model"):
        dashboard.model_page("other")


def test_model_page_matches_training_output(spark, release, capsys):
    training_entry = Journal(spark, release / "models").latest
    page_df = model_page_job(spark, release / "models")
    metrics_df = training_entry.table("model_metrics")
    common_columns = [name for name in page_df.columns if name in metrics_df.columns]
    assert len(common_columns) == 14
    assert_rows(page_df.select(common_columns), metrics_df.select(common_columns))
    split = training_entry.document("training_manifest.json")["split"]
    best_row = metrics_df.where("is_best").first()
    for row in page_df.collect():
        assert row.calibration_rows == row.team_error_rows == split["test_rows"]
        assert row.compared_agents == row.test_agents == split["test_agents"]
        assert row.compared_model == best_row.model
    assert run(f"models --models {release / 'models'}") == 0
    assert "The metrics show" in capsys.readouterr().out


def test_model_page_reports_all_invalid_artifacts(spark, release, tmp_path):
    training_entry = Journal(spark, release / "models").latest
    evaluation = training_entry.document("evaluation.json")
    calibration_df = training_entry.table("calibration")
    with Journal(spark, tmp_path).publish() as entry:
        entry.write_document("evaluation.json", evaluation | {"models": {}})
        entry.write_table("calibration", calibration_df.drop("bin"))
        Path(entry.path("team_errors")).write_text("deliberately not Parquet")
    expected_error = "holds no model; training_manifest.json is absent .*columns bin; team_errors is unreadable"
    with pytest.raises(DataError, match=expected_error):
        open_model_pages(spark, tmp_path)

    with Journal(spark, tmp_path).publish() as entry:
        for name in ("evaluation.json", "training_manifest.json"):
            entry.write_document(name, training_entry.document(name))
        entry.write_tables(
            {
                "calibration": calibration_df.limit(0),
                "team_errors": training_entry.table("team_errors"),
            }
        )
    with pytest.raises(DataError, match="no bins for dummy_prior"):
        model_page_job(spark, tmp_path, model="dummy_prior")


def test_stage_cleans_up_scratch_tables(spark, messy, tmp_path):
    def list_scratch_tables() -> set[Path]:
        """List only this application's scratch tables, as others may use the shared directory."""
        return set(
            Path(scratch_path(spark, "unused").removeprefix("file:")).parent.iterdir()
        )

    tables_before = list_scratch_tables()
    assert run_preprocess(spark, messy, tmp_path).table("transcripts").count() > 0
    assert list_scratch_tables() == tables_before


@pytest.mark.usefixtures("spark")
def test_refresh_rejects_batch_without_row_numbers(messy, tmp_path, capsys):
    for name in ("calls", "transcripts"):
        (tmp_path / f"{name}.csv").write_text(",".join(FEEDS[name].columns) + "\n1,1\n")
    assert (
        run(f"refresh --roster {messy} --input {tmp_path} --output {tmp_path}/out") == 1
    )
    assert "calls lacks the columns row_no" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("options", "heading"),
    [("--search ( --literal", "median_score"), ("--quality", "missing_after")],
)
def test_dashboard_command(release, capsys, options, heading):
    input_args = f"--processed {release / 'processed'} --scored {release / 'scored'}"
    assert run(f"dashboard {input_args} {options}") == 0
    assert heading in capsys.readouterr().out


@pytest.mark.parametrize(
    ("stage", "name"),
    [
        ("processed", "training_set"),
        ("scored", "agent_day_features"),
        ("scored", "window_scenarios"),
        ("scored", "weekend_load"),
    ],
)
def test_queries_reuse_published_stage_output(
    spark, release, messy, monkeypatch, stage, name
):
    monkeypatch.delattr(CleanFeeds, "__init__")
    assert_matches_sql(
        find_query(name)(spark, release / stage), messy, load_statement(name)
    )


def test_published_features_are_recomputed_for_different_window(spark, release):
    features = load_features(spark, release / "scored", window=1)
    assert_rows(
        features.select("rolling_call_count"), features.selectExpr("double(call_count)")
    )


def test_stage_exports_as_csv_and_json(spark, release, tmp_path):
    assert run(f"export --input {release / 'analytics'} --output {tmp_path}") == 0
    analytics_entry = Journal(spark, release / "analytics").latest
    assert read_csv(spark, f"{tmp_path}/risk_distribution.csv").count() == 3
    manifest = json.loads((tmp_path / "analytics_manifest.json").read_text())
    assert manifest == analytics_entry.document("analytics_manifest.json")
    assert run(f"export --input {release / 'scored'} --output {tmp_path}") == 1


def test_dashboard_reports_all_missing_inputs(spark, tmp_path):
    with Journal(spark, tmp_path / "processed").publish() as entry:
        entry.write_document(
            "quality_report.json", {"status": "passed", "relationships": {}}
        )
    Journal(spark, tmp_path / "scored").replace({"risk_scores": spark.range(1)})
    expected_error = "section totals; .*section tables; agent_day_features is absent .*lacks the columns"
    with pytest.raises(DataError, match=expected_error):
        open_dashboard(spark, tmp_path / "processed", tmp_path / "scored")


def test_evidence_documents(spark, tiny):
    rows = evidence_documents(spark, tiny).collect()
    documents = {row.document: json.loads(row.content) for row in rows}
    assert documents["quality_report"]["tables"]["agents"]["extra_columns"] == ["site"]
    score_count = documents["scoring_manifest"]["score_rows"]
    assert documents["training_manifest"]["dataset"]["agent_count"] == score_count
    assert documents["health_report"]["score_distribution"]["rows"] == score_count
    assert (
        documents["evaluation"]["best_model"]
        in documents["training_manifest"]["models"]
    )


@pytest.mark.usefixtures("spark")
def test_empty_cleaned_table_fails_before_writing_output(tmp_path, capsys):
    tables = {name: make_feed_rows(name, [{}]) for name in FEEDS}
    tables["calls"][0]["agent_id"] = 99
    input_dir = write_folder(tmp_path / "in", tables)
    assert (
        run(f"release --input {input_dir} --output {tmp_path}/out --run-version v") == 1
    )
    assert (
        "no rows in calls; cleaning leaves no rows in transcripts"
        in capsys.readouterr().err
    )
    assert not (tmp_path / "out").exists()


def test_rerun_supersedes_previous_output(spark, tmp_path):
    input_dir = write_folder(
        tmp_path / "in", {name: make_feed_rows(name, [{}]) for name in FEEDS}
    )
    for weights in ("1 0 0 0", "0 0 0.5 0.5"):
        assert (
            run(
                f"score --input {input_dir} --output {tmp_path}/out --weights {weights}"
            )
            == 0
        )
    manifest = Journal(spark, tmp_path / "out").latest.document("scoring_manifest.json")
    assert (manifest["weights"]["tone"], manifest["source_quality_status"]) == (
        0.5,
        "passed",
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("preprocess --iqr-multiplier 0", "iqr_multiplier"),
        ("score --window 0", "window"),
        ("score --weights 1 1 1 1", "add up to 1"),
        ("train --test-share 1", "test_share"),
        ("train --trees 0", "trees"),
        ("analyze", "risk_scores is absent"),
    ],
)
def test_invalid_arguments_are_rejected(tmp_path, capsys, command, complaint):
    assert run(f"{command} --input {tmp_path} --output {tmp_path}") == 1
    assert complaint in capsys.readouterr().err


def test_cli_lists_and_runs_queries_by_name(spark, tiny, tmp_path, capsys):
    assert run("list") == 0
    assert "calibration_table: " in capsys.readouterr().out
    assert run("list calibration_table") == 0
    assert capsys.readouterr().out.startswith("calibration_table(bins)")
    command = f"query --name calibration_table --input {tiny}"
    assert run(f"{command} --set bins=2 --save {tmp_path}/bins.csv") == 0
    assert_rows(
        read_csv(spark, f"{tmp_path}/bins.csv").select("bin").distinct(),
        [("1",), ("2",)],
    )
    assert run(f"{command} --set colour=red") == 1
