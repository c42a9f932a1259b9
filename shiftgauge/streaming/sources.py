"""Streaming file sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.schema import CALLS, RECEIVED_AT, ROW_NO, TRANSCRIPTS, Feed, ColumnType


def _feed_schema(feed: Feed) -> str:
    fields = [
        f"{rule.name} {'long' if rule.kind is ColumnType.ID else 'string'}"
        for rule in feed.rules
    ]
    return ", ".join([f"{ROW_NO} long", *fields, f"{RECEIVED_AT} timestamp"])


SCHEMAS = {
    CALLS.name: _feed_schema(CALLS),
    TRANSCRIPTS.name: _feed_schema(TRANSCRIPTS),
    "past_predictions": (
        "agent_id long, model string, metric_date date, team string, "
        "actual int, predicted int, probability double"
    ),
    "past_scores": (
        "agent_id long, run_id long, name string, team string, metric_date date, "
        "risk_level string, risk_score double, workload_score double, "
        "efficiency_friction_score double, tone_score double, recovery_context_score double"
    ),
}


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet``, which may be a landing directory or a single file."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, while a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
