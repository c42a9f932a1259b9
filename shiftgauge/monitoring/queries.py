"""Predefined monitoring queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.modelling.dataset import MODEL_FEATURES
from shiftgauge.modelling.queries import training_set
from shiftgauge.monitoring import drift, health, score_files
from shiftgauge.monitoring.drift import DEFAULT_THRESHOLDS, Thresholds
from shiftgauge.monitoring.store import RunStore
from shiftgauge.sources.scratch import scratch_path
from shiftgauge.sources.tables import read_table


def _read_runs_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "score_runs"), read_table(
        spark, data_dir, "past_scores"
    )


def score_file_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations by type in each run's score file, before it is analysed or stored.

    A file is valid if it is non-empty and has one row per agent, each with a date, scores within
    0 to 100 and a known level. Only a valid file can be stored.
    """
    return score_files.count_file_violations(*_read_runs_and_scores(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each run's scores without agent identifiers: mean, spread, quartiles, level shares.

    Invalid rows are excluded. The profile is used both as a baseline and to compare later runs
    against that baseline.
    """
    return score_files.compute_score_distribution(
        read_table(spark, data_dir, "past_scores")
    )


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count review level transitions between each agent's consecutive runs.

    A stable distribution can hide people moving in and out of review. An agent who skipped a run is
    compared with the last run that includes them.
    """
    return score_files.transitions(read_table(spark, data_dir, "past_scores"))


def run_health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five health checks for each run, whether or not it can be stored.

    The checks cover quality status, one row per agent, score range, split overlap and required
    columns.
    """
    return health.evaluate_health_checks(*_read_runs_and_scores(spark, data_dir))


def drift_report(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare each run's schemas and score distribution with its baseline and report alerts.

    An alert fires when column names change, or when the mean score or a level's share moves by more
    than its threshold. It means the data needs review and does not reflect anyone's health.
    """
    runs, scores = _read_runs_and_scores(spark, data_dir)
    profiled = runs.join(score_files.compute_score_distribution(scores), "run_id")
    return drift.compare_to_baselines(profiled, thresholds).select(
        "run_id", *drift.DRIFT_COLUMNS
    )


def level_share_drift(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare each review level's share with its baseline share, for runs that have a baseline.

    This shows which level caused a share alert, since growth at High and Low mean different things.
    """
    runs, scores = _read_runs_and_scores(spark, data_dir)
    return drift.compute_share_drift(
        runs.join(score_files.compute_score_distribution(scores), "run_id"), thresholds
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model feature's weekly distribution from the first week.

    The Kolmogorov-Smirnov distance ranges from 0 for identical distributions to 1 for
    non-overlapping ones. It needs no labels, so it detects drift before model error is measurable.
    """
    return drift.compute_weekly_drift(training_set(spark, data_dir), MODEL_FEATURES)


def operations_job(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Submit every listed run to the store and return its outcome, stored row count and health.

    A run is rejected if its scores, baseline or manifest are invalid, or its version already
    exists. A stored run that fails a check or raises an alert is marked for review.
    """
    store = RunStore(spark, store_dir or scratch_path(spark, "run-store"))
    submissions = store.offer(*_read_runs_and_scores(spark, data_dir), thresholds)
    return submissions.select("run_id", "outcome", "stored_rows", "health")


def _populate_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> RunStore:
    store = RunStore(spark, store_dir or scratch_path(spark, "run-store"))
    store.offer(*_read_runs_and_scores(spark, data_dir))
    return store


def snapshot_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Submit every listed run to the store and return the committed score history.

    The history records results over time, without names, teams or text. Stored versions are
    immutable and committed atomically.
    """
    return _populate_store(spark, data_dir, store_dir).scores()


def stored_run_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile each stored version's metadata with its actual score and model counts.

    ``is_whole`` is false for a version that has lost or gained rows since it was stored, e.g. after
    a partial restore from a backup. If given, ``store_dir`` is only read. Otherwise, the runs in
    ``data_dir`` are written to a scratch store to preview what would be recorded.
    """
    store = (
        RunStore(spark, store_dir)
        if store_dir
        else _populate_store(spark, data_dir, None)
    )
    return store.audit()
