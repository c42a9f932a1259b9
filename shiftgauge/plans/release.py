"""Release pipeline: run all stages from raw feeds to a snapshot, validate and write a receipt."""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shiftgauge import __version__
from shiftgauge.errors import DataError, raise_if_any
from shiftgauge.features.agent_days import FEATURE_TABLE
from shiftgauge.functions.text import WHITE_SPACE
from shiftgauge.modelling.models import load_model
from shiftgauge.monitoring.store import RunStore
from shiftgauge.plans.analytics import (
    ANALYTICS_MANIFEST,
    ANALYTICS_TABLES,
    run_analytics,
)
from shiftgauge.plans.operations import HEALTH_BASELINE, HEALTH_REPORT, run_operations
from shiftgauge.plans.preprocess import run_preprocess
from shiftgauge.plans.scoring import run_scoring
from shiftgauge.plans.training import (
    DEFAULT_EXPERIMENT,
    EVALUATION,
    MODEL_NAMES,
    TRAINING_MANIFEST,
    TRAINING_TABLES,
    Experiment,
    run_training,
)
from shiftgauge.quality.outliers import IQR_MULTIPLIER
from shiftgauge.quality.report import QUALITY_REPORT
from shiftgauge.schema import FEEDS
from shiftgauge.scoring.outputs import SCORE_TABLE, SCORING_MANIFEST
from shiftgauge.scoring.rules import DEFAULT_WEIGHTS, Weights
from shiftgauge.session import run_concurrently, map_concurrently
from shiftgauge.sources import files
from shiftgauge.sources.journal import Journal

RECEIPT = "receipt.json"

# Required outputs, keyed by stage directory.
EXPECTED_OUTPUTS = {
    "processed": (*FEEDS, QUALITY_REPORT),
    "scored": (FEATURE_TABLE, SCORE_TABLE, SCORING_MANIFEST),
    "analytics": (*ANALYTICS_TABLES, ANALYTICS_MANIFEST),
    "models": (*MODEL_NAMES, *TRAINING_TABLES, EVALUATION, TRAINING_MANIFEST),
    "operations": (HEALTH_REPORT,),
}


def _load_outputs(spark: SparkSession, root: str, stages: list[str]) -> dict[str, Any]:
    """Load every expected output, mapping its name to parsed JSON, a model or a table row count."""
    journals = {stage: Journal(spark, f"{root}/{stage}") for stage in stages}
    raise_if_any(
        error
        for stage in stages
        for error in journals[stage].absent(*EXPECTED_OUTPUTS[stage])
    )
    entries = {
        name: journals[stage].latest
        for stage in stages
        for name in EXPECTED_OUTPUTS[stage]
    }

    def load_output(name: str) -> Any:
        if name.endswith(".json"):
            return entries[name].document(name)
        if name in MODEL_NAMES:
            return load_model(spark, entries[name].path(name))
        return entries[name].table(name).count()

    return map_concurrently(spark, load_output, entries)


def _collect_counts(outputs: dict[str, Any], store: RunStore) -> dict[str, int]:
    quality = outputs[QUALITY_REPORT]
    health = outputs[HEALTH_REPORT]
    split = outputs[TRAINING_MANIFEST]["split"]
    levels = outputs[SCORING_MANIFEST]["levels"]
    quality_metrics = ("corrections", "outliers_reported", "relationship_warnings")
    return {
        **{
            f"input_rows.{name}": quality["tables"][name]["input_rows"]
            for name in FEEDS
        },
        **{f"cleaned_rows.{name}": outputs[name] for name in FEEDS},
        **{name: quality["totals"][name] for name in quality_metrics},
        "feature_rows": outputs[FEATURE_TABLE],
        "score_rows": outputs[SCORE_TABLE],
        **{f"level.{name}": level["agents"] for name, level in levels.items()},
        "team_rows": outputs["team_summary"],
        **{
            name: split[name]
            for name in ("train_agents", "test_agents", "overlapping_agents")
        },
        "stored_score_rows": store.scores().count(),
        "stored_models": store.models().count(),
        "failed_health_checks": sum(not passed for passed in health["checks"].values()),
        "alerts": len(health["comparison"]["alerts"]),
    }


def run_release(
    spark: SparkSession,
    input_dir: str,
    output_root: str,
    run_version: str,
    *,
    iqr_multiplier: float = IQR_MULTIPLIER,
    weights: Weights = DEFAULT_WEIGHTS,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> dict[str, Any]:
    """Run all stages, writing to an empty ``output_root``, and return the receipt.

    The receipt is written last and acts as the success marker. Partial output is never deleted, so
    rerun a failed release in a new directory.
    """
    run_version = run_version.strip(WHITE_SPACE)
    if not (0 < len(run_version) <= 100 and run_version.isprintable()):
        raise ValueError("run_version must be 1 to 100 printable characters")
    if files.children(spark, str(output_root)):
        raise DataError(f"{output_root} is not empty; choose a new destination")
    processed_dir, scored_dir, analytics_dir, models_dir, operations_dir, store_dir = (
        f"{output_root}/{stage}" for stage in (*EXPECTED_OUTPUTS, "store")
    )

    run_preprocess(spark, input_dir, processed_dir, iqr_multiplier)
    run_scoring(spark, processed_dir, scored_dir, experiment.window, weights)
    run_concurrently(
        spark,
        lambda: run_training(spark, processed_dir, models_dir, experiment, scored_dir),
        lambda: run_analytics(spark, scored_dir, analytics_dir),
    )
    _, outputs = run_concurrently(
        spark,
        lambda: run_operations(
            spark,
            run_version,
            processed_dir=processed_dir,
            scored_dir=scored_dir,
            models_dir=models_dir,
            store_dir=store_dir,
            output_dir=operations_dir,
            initialize_baseline=True,
        ),
        lambda: _load_outputs(
            spark, output_root, ["processed", "scored", "analytics", "models"]
        ),
    )
    outputs |= _load_outputs(spark, output_root, ["operations"])
    outputs[HEALTH_BASELINE] = files.read_json_document(
        spark, f"{operations_dir}/{HEALTH_BASELINE}"
    )
    counts = _collect_counts(outputs, RunStore(spark, store_dir))
    if counts["stored_score_rows"] != counts["score_rows"]:
        raise DataError("the store does not hold every score of this run")

    settings = {
        "iqr_multiplier": iqr_multiplier,
        "weights": asdict(weights),
        **asdict(experiment),
    }
    receipt = {
        "receipt_version": 1,
        "library_version": __version__,
        "run_version": run_version,
        "settings": settings,
        "amounts": counts,
        "quality_status": outputs[QUALITY_REPORT]["status"],
        "best_model": outputs[EVALUATION]["best_model"],
        "health_status": outputs[HEALTH_REPORT]["status"],
        "verified_outputs": sorted(outputs),
    }
    files.write_document(spark, f"{output_root}/{RECEIPT}", receipt)
    return receipt


def release_documents(spark: SparkSession, output_root: str) -> DataFrame:
    """Return one row per JSON document published by a release's stages, for downstream tools."""
    paths = [
        Journal(spark, f"{output_root}/{stage}").latest.path(name)
        for stage, names in EXPECTED_OUTPUTS.items()
        for name in names
        if name.endswith(".json")
    ]
    return spark.read.text(paths, wholetext=True).selectExpr(
        "replace(_metadata.file_name, '.json') AS document",
        "element_at(split(_metadata.file_path, '/'), -3) AS stage",
        "json_object_keys(value) AS sections",
        "value AS content",
    )
