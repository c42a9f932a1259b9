"""Tests that streaming jobs match their batch SQL across micro-batches, crashes and compactions."""

from __future__ import annotations

import datetime
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shiftgauge.errors import DataError
from shiftgauge.features.inputs import prepare_roster
from shiftgauge.plain_sql import load_statement
from shiftgauge.sources import incremental
from shiftgauge.sources.journal import Journal
from shiftgauge.sources.tables import load_feeds
from shiftgauge.streaming.calls import CallIngestion, DailyWorkload, WorkloadAlerts
from shiftgauge.streaming.monitors import (
    LatestScores,
    PredictionMonitor,
    QualityCounters,
)
from shiftgauge.streaming.queries import (
    stream_call_intake,
    stream_call_tone_join,
    stream_daily_workload,
)
from shiftgauge.streaming.scoring import LiveScores
from shiftgauge.streaming.sources import read_stream
from shiftgauge.streaming.tone import CallToneJoin
from tests.building import NOON, day, make_feed_rows, to_arrow
from tests.comparing import assert_matches_sql, assert_rows


def write_batch(base_dir: Path, name: str, table: pa.Table) -> None:
    landing_dir = base_dir / f"{name}.parquet"
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        table, landing_dir / f"delivery-{len(list(landing_dir.iterdir()))}.parquet"
    )


def write_feed_batch(base_dir: Path, name: str, overrides: list[dict]) -> None:
    write_batch(base_dir, name, to_arrow(name, make_feed_rows(name, overrides)))


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Return a runner that streams tables in three batches, restarting the job before each.

    The second batch crashes after the sink commit but before Spark's checkpoint commit, so it is
    replayed.
    """
    monkeypatch.setattr(incremental, "COMPACTION_ENTRIES", 2)

    def run(make_job, input_dir: str, *table_names: str, order_by: str | None = None):
        def process_available(job):
            return job.catch_up(
                *(read_stream(spark, tmp_path, name) for name in table_names)
            )

        for batch_index in range(3):
            for name in table_names:
                table = pq.read_table(f"{input_dir}/{name}.parquet")
                table = table.sort_by(order_by) if order_by else table
                batch_size = len(table) // 3 + 1
                write_batch(
                    tmp_path, name, table.slice(batch_index * batch_size, batch_size)
                )
            job = make_job(spark, tmp_path / "state")
            if batch_index != 1:
                result_df = process_available(job)
                continue

            def apply_then_fail(batch_df, batch_id, apply_batch=job.apply_batch):
                apply_batch(batch_df, batch_id)
                raise RuntimeError("stopped")

            job.apply_batch = apply_then_fail
            with pytest.raises(StreamingQueryException, match="stopped"):
                process_available(job)
        return result_df

    return run


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (CallIngestion, "stream_call_intake"),
        (DailyWorkload, "stream_daily_workload"),
        (QualityCounters, "stream_quality_counters"),
    ],
)
def test_call_streams(replay, messy, job, definition):
    assert_matches_sql(replay(job, messy, "calls"), messy, load_statement(definition))


def test_workload_alerts(spark, replay, tiny):
    agents_df = prepare_roster(load_feeds(spark, tiny)).context
    alerts_df = replay(lambda *args: WorkloadAlerts(*args, agents_df), tiny, "calls")
    assert_matches_sql(alerts_df, tiny, load_statement("stream_workload_alerts"))


def test_live_scores(spark, replay, messy):
    roster = prepare_roster(load_feeds(spark, messy))
    scores_df = replay(
        lambda *args: LiveScores(*args, roster), messy, "calls", "transcripts"
    )
    assert_matches_sql(scores_df, messy, load_statement("stream_scoring"))


@pytest.mark.parametrize("order", [None, "received_at"])
def test_tone_join_backfill_is_order_independent(replay, messy, order):
    joined_df = replay(CallToneJoin, messy, "calls", "transcripts", order_by=order)
    assert_matches_sql(joined_df, messy, load_statement("stream_call_tone_join"))


def test_tone_join_splits_skewed_key_across_tasks(spark, tmp_path):
    skew_session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }.items():
        skew_session.conf.set(name, value)
    for _ in range(4):
        write_feed_batch(tmp_path, "calls", [{"call_id": 1, "transcript_id": 1}] * 2000)
    write_feed_batch(tmp_path, "transcripts", [{}])
    joined_df = stream_call_tone_join(skew_session, tmp_path)
    rows_per_task = [
        count for _, count in joined_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == 8000 > max(rows_per_task)


def test_tone_join_matches_month_late_records_after_restarts(spark, tmp_path):
    def ingest_and_join(call_id: int, transcript_id: int, days: int):
        for name, record_id in {"calls": call_id, "transcripts": transcript_id}.items():
            received_at = NOON + datetime.timedelta(days)
            row = {
                "call_id": record_id,
                "transcript_id": record_id,
                "received_at": received_at,
            }
            write_feed_batch(tmp_path, name, [row])
        return stream_call_tone_join(spark, tmp_path, tmp_path / "state").select(
            "call_id"
        )

    assert_rows(ingest_and_join(1, 1, days=0), [(1,)])
    assert_rows(ingest_and_join(2, 3, days=-30), [(1,)])
    assert_rows(ingest_and_join(3, 2, days=-32), [(1,), (2,), (3,)])


def test_tone_join_handles_epoch_timestamps_with_symmetric_window(spark, tmp_path):
    epoch = datetime.datetime.fromtimestamp(0, datetime.UTC)
    hours = range(-240, 241, 12)
    timestamps = [epoch + datetime.timedelta(hours=hour) for hour in hours]
    for name in ("calls", "transcripts"):
        rows = [
            {"call_id": 1, "transcript_id": 1, "received_at": ts} for ts in timestamps
        ]
        write_feed_batch(tmp_path, name, rows)
    row_nos = range(1, len(hours) + 1)
    expected = [
        (left, right) for left in row_nos for right in row_nos if abs(left - right) <= 4
    ]
    joined_df = stream_call_tone_join(spark, tmp_path)
    assert_rows(joined_df.select("call_row_no", "transcript_row_no"), expected)


@pytest.mark.parametrize(
    ("job", "table", "definition"),
    [
        (PredictionMonitor, "past_predictions", "stream_prediction_monitor"),
        (LatestScores, "past_scores", "stream_latest_scores"),
    ],
)
def test_log_streams(replay, tiny, job, table, definition):
    sort_col = "probability" if job is PredictionMonitor else "risk_score"
    assert_matches_sql(
        replay(job, tiny, table, order_by=sort_col), tiny, load_statement(definition)
    )


def test_late_duplicate_with_lower_row_no_retracts_totals_and_alerts(spark, tmp_path):
    agents_df = spark.range(1, 3).selectExpr(
        "id AS agent_id", "1 AS baseline_calls_per_day"
    )

    def process_available():
        jobs = DailyWorkload(spark, tmp_path / "a"), WorkloadAlerts(
            spark, tmp_path / "b", agents_df
        )
        return [job.catch_up(read_stream(spark, tmp_path, "calls")) for job in jobs]

    write_feed_batch(tmp_path, "calls", [{}] * 8 + [{"call_date": str(day(1))}])
    assert process_available()[1].count() == 6
    write_feed_batch(tmp_path, "calls", [{"row_no": 0, "call_id": 9, "agent_id": 2}])
    workload_df, alerts_df = process_available()
    counts_df = workload_df.select("agent_id", "call_date", "call_count")
    assert_rows(counts_df, [(1, day(0), 8), (2, day(0), 1)])
    assert alerts_df.isEmpty()


def test_running_ingestion_quarantines_invalid_rows_with_raw_values(spark, tmp_path):
    write_feed_batch(tmp_path, "calls", [{}])
    job = CallIngestion(spark, tmp_path / "state")
    query = job.start(
        read_stream(spark, tmp_path, "calls", 1), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        staging_path = tmp_path / "staged"
        pq.write_table(
            to_arrow("calls", make_feed_rows("calls", [{"call_date": " soon"}])),
            staging_path,
        )
        staging_path.rename(tmp_path / "calls.parquet" / "late.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().count() == 1
    assert_rows(
        job.quarantine().select("call_date", "lacking_columns"),
        [(" soon", ["call_date"])],
    )


def test_backlog_is_committed_one_file_per_batch(spark, tmp_path):
    for call_id in (1, 2):
        write_feed_batch(tmp_path, "calls", [{"row_no": call_id, "call_id": call_id}])
    workload_df = stream_daily_workload(
        spark, tmp_path, tmp_path / "state", batch_files=1
    )
    assert_rows(workload_df.select("call_count"), [(2,)])
    assert len(Journal(spark, tmp_path / "state").entries) == 2


def test_rejects_state_tables_without_checkpoint(spark, tmp_path):
    write_feed_batch(tmp_path, "calls", [{}])
    stream_call_intake(spark, tmp_path, tmp_path / "state")
    ignore_checkpoint = shutil.ignore_patterns("_checkpoint")
    shutil.copytree(tmp_path / "state", tmp_path / "restored", ignore=ignore_checkpoint)
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        stream_call_intake(spark, tmp_path, tmp_path / "restored")
