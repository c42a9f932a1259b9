"""Operations job: store a snapshot of a completed run and publish its health report."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shiftgauge.errors import DataError
from shiftgauge.monitoring.drift import DEFAULT_THRESHOLDS, Thresholds
from shiftgauge.monitoring.health import STORED
from shiftgauge.monitoring.store import RunStore
from shiftgauge.operators.frames import create_small_df
from shiftgauge.plans.dashboard import open_dashboard
from shiftgauge.sources import files
from shiftgauge.sources.journal import Entry, Journal
from shiftgauge.sources.scratch import releases_scratch

HEALTH_REPORT = "health_report.json"
HEALTH_BASELINE = "health_baseline.json"

_REJECTION_MESSAGES = {
    "bad_scores": "its scores are not valid",
    "bad_baseline": "the health baseline is unreadable, or absent and not to be initialized",
    "bad_manifest": "its version, fingerprint or best model is not valid",
    "version_reused": "its version is taken; the earlier run is untouched",
}


@releases_scratch
def run_operations(
    spark: SparkSession,
    run_version: str,
    *,
    processed_dir: str,
    scored_dir: str,
    models_dir: str,
    store_dir: str,
    output_dir: str,
    baseline_path: str | None = None,
    initialize_baseline: bool = False,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Entry:
    """Validate a run, store it once under its version, and publish its health report.

    The baseline is stored in ``output_dir`` unless ``baseline_path`` is given. It is created only
    on request and never overwritten. If a previous call was interrupted after storing the same
    run, this call resumes by writing the baseline and the report.
    """
    run = open_dashboard(spark, processed_dir, scored_dir, models_dir)
    evaluation = run.models.evaluation
    manifest = run.models.manifest
    baseline_path = baseline_path or f"{output_dir}/{HEALTH_BASELINE}"
    baseline = (
        files.read_text(spark, baseline_path)
        if files.exists(spark, baseline_path)
        else None
    )
    metrics = {
        model: json.dumps(values, sort_keys=True, separators=(",", ":"))
        for model, values in evaluation["models"].items()
    }
    store = RunStore(spark, store_dir)
    run_id = store.next_run_id()
    run_metadata = {
        "run_id long": run_id,
        "run_version string": run_version,
        "created_at timestamp_ltz": datetime.datetime.now(datetime.UTC),
        "quality_status string": run.quality_report["status"],
        "feature_rows long": run.features.count(),
        "dataset_fingerprint string": manifest["dataset"]["fingerprint"],
        "best_model string": evaluation["best_model"],
        "model_names array<string>": list(metrics),
        "model_metrics map<string, string>": metrics,
        "overlapping_agents long": manifest["split"]["overlapping_agents"],
        "feature_columns array<string>": run.features.columns,
        "score_columns array<string>": run.scores.columns,
        "initialize_baseline boolean": initialize_baseline,
        "baseline_json string": baseline,
    }
    runs_df = create_small_df(
        spark, [list(run_metadata.values())], ", ".join(run_metadata)
    )
    scores_df = run.scores.withColumn("run_id", F.lit(run_id).cast("long"))
    (result,) = store.offer(runs_df, scores_df, thresholds, baseline_path).collect()
    journal = Journal(spark, output_dir)
    reported_versions = journal.notes.get("reported_versions", [])
    report = result.health_report if result.outcome == STORED else None
    if (
        result.outcome == "version_reused"
        and result.run_version not in reported_versions
    ):
        report = store.health_report(
            result.run_version, result.dataset_fingerprint, run.scores
        )
    if report is None:
        raise DataError(
            f"run {run_version!r} was not stored: {_REJECTION_MESSAGES[result.outcome]}"
        )
    with journal.publish() as entry:
        entry.notes["reported_versions"] = [*reported_versions, result.run_version]
        entry.write_document(HEALTH_REPORT, json.loads(report))
    return entry
