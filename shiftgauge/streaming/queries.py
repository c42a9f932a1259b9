"""Streaming entry points that process all available files in a data directory and return a table.

When rerun with the same ``state_dir``, a job resumes from its checkpoint and reads only new files.
``batch_files`` limits the number of files per feed in each micro-batch, so a large backlog is
committed incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.features.inputs import ROSTER_FEEDS, prepare_roster
from shiftgauge.quality.cleaning import PAIRED_FEEDS, clean_folder
from shiftgauge.sources.scratch import scratch_path
from shiftgauge.sources.tables import load_feeds
from shiftgauge.streaming.calls import CallIngestion, DailyWorkload, WorkloadAlerts
from shiftgauge.streaming.monitors import (
    LatestScores,
    PredictionMonitor,
    QualityCounters,
)
from shiftgauge.streaming.scoring import LiveScores
from shiftgauge.streaming.sources import read_stream
from shiftgauge.streaming.tone import CallToneJoin


def _resolve_state_dir(spark: SparkSession, state_dir: str | None) -> str:
    return state_dir or scratch_path(spark, "stream")


def _read_streams(
    spark: SparkSession, data_dir: str, names: Sequence[str], batch_files: int | None
) -> list[DataFrame]:
    return [read_stream(spark, data_dir, name, batch_files) for name in names]


def stream_call_intake(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Validate and deduplicate incoming calls, and quarantine invalid rows.

    The table has one row per call ID with parsed values and no imputation. A duplicate with a lower
    ``row_no`` replaces the stored record, no matter how late it arrives.
    """
    job = CallIngestion(spark, _resolve_state_dir(spark, state_dir))
    return job.catch_up(*_read_streams(spark, data_dir, ["calls"], batch_files))


def stream_daily_workload(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Compute each agent's daily call count and mean handling times.

    Supervisors can see the daily workload without waiting for transcripts or a batch run.
    Late-arriving calls update the totals for their call date.
    """
    job = DailyWorkload(spark, _resolve_state_dir(spark, state_dir))
    return job.catch_up(*_read_streams(spark, data_dir, ["calls"], batch_files))


def stream_workload_alerts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Flag sliding windows in which an agent's call volume reaches the overload threshold.

    An alert is raised for each seven-day window with at least 1.15 times the baseline call volume.
    It is retracted if a late duplicate brings that window back below the threshold.
    """
    agents = clean_folder(
        spark, data_dir, ["agents"], ["baseline_calls_per_day"]
    ).table("agents")
    job = WorkloadAlerts(spark, _resolve_state_dir(spark, state_dir), agents)
    return job.catch_up(*_read_streams(spark, data_dir, ["calls"], batch_files))


def stream_call_tone_join(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Enrich calls with sentiment from transcripts that arrived within two days of them.

    Difficult calls are visible as soon as both records arrive, without exposing transcript text.
    Redelivered rows produce additional matches, and files may arrive in any order.
    """
    job = CallToneJoin(spark, _resolve_state_dir(spark, state_dir))
    return job.catch_up(*_read_streams(spark, data_dir, PAIRED_FEEDS, batch_files))


def stream_quality_counters(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Compute hourly data quality metrics for the call feed.

    Rows with missing keys, invalid cells and late rows are counted by hour of arrival, so a broken
    export can be detected before the next scoring run.
    """
    job = QualityCounters(spark, _resolve_state_dir(spark, state_dir))
    return job.catch_up(*_read_streams(spark, data_dir, ["calls"], batch_files))


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Compute each agent's risk score from streaming calls and transcripts and a static roster.

    After each micro-batch, the scores match a batch run over all rows received so far, but only the
    affected agents are recomputed.
    """
    roster = prepare_roster(load_feeds(spark, data_dir, ROSTER_FEEDS))
    job = LiveScores(spark, _resolve_state_dir(spark, state_dir), roster)
    return job.catch_up(*_read_streams(spark, data_dir, PAIRED_FEEDS, batch_files))


def stream_prediction_monitor(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Compute prediction, calibration and error metrics per model and day.

    A mean probability that drifts from the positive rate, or a rising Brier score, is the first
    sign that a model needs retraining.
    """
    job = PredictionMonitor(spark, _resolve_state_dir(spark, state_dir))
    return job.catch_up(
        *_read_streams(spark, data_dir, ["past_predictions"], batch_files)
    )


def stream_latest_scores(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Return the latest score for each agent, omitting name and team for privacy.

    Score files may arrive in any order, and an older score never overwrites a newer one. The last
    high-risk date is also retained so that recent peaks remain visible.
    """
    job = LatestScores(spark, _resolve_state_dir(spark, state_dir))
    return job.catch_up(*_read_streams(spark, data_dir, ["past_scores"], batch_files))
