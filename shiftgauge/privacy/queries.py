"""Entry points for privacy jobs that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.privacy.publishing import (
    MIN_GROUP_SIZE,
    export_pseudonymised,
    summarize_with_suppression,
)
from shiftgauge.privacy.requests import (
    PERSONAL_TABLES,
    erase_agents,
    expire_texts,
    export_records,
)
from shiftgauge.scoring.inputs import load_scores
from shiftgauge.sources.scratch import scratch_path
from shiftgauge.sources.tables import read_table, read_tables


def small_group_summary(
    spark: SparkSession, data_dir: str, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Aggregate scores by team and role, suppressing groups small enough to identify a person.

    Groups below ``min_group_size`` are pooled into one row, which is suppressed if it is still
    too small.
    """
    return summarize_with_suppression(load_scores(spark, data_dir), min_group_size)


def pseudonymised_scores(
    spark: SparkSession,
    data_dir: str,
    secret: str,
    scope: str = "model-review",
    export_dir: str | None = None,
    mapping_dir: str | None = None,
) -> DataFrame:
    """Export the score history under scoped pseudonyms, storing the ID mapping separately.

    Analysts can track an agent across runs without identifying them, and exports with different
    scopes cannot be linked. Anyone with the ``secret`` can re-identify the agents.
    """
    return export_pseudonymised(
        read_table(spark, data_dir, "past_scores"),
        secret,
        scope,
        export_dir or scratch_path(spark, "export"),
        mapping_dir or scratch_path(spark, "mapping"),
    )


def agent_access_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export records for data subject access requests; return a summary of each agent's export.

    This lets agents verify the data behind their score. Raw rows, including invalid ones, are
    copied from all eight tables that contain personal data. Transcripts with ambiguous ownership
    are withheld and counted.
    """
    tables = read_tables(spark, data_dir, [*PERSONAL_TABLES, "privacy_requests"])
    output_dir = output_dir or scratch_path(spark, "access")
    return export_records(tables, tables["privacy_requests"], output_dir)


def agent_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply erasure requests across eight tables, honouring legal holds; return the audit table.

    The tables are copied without the erased agents and their transcripts, and the copies are
    validated before they are published. Rows retained under a legal hold are counted as blocked.
    """
    tables = read_tables(spark, data_dir, [*PERSONAL_TABLES, "privacy_requests"])
    output_dir = output_dir or scratch_path(spark, "erasure")
    return erase_agents(tables, tables["privacy_requests"], output_dir)


def transcript_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_days: float = 14,
) -> DataFrame:
    """Remove transcript text after the retention period, except under legal hold.

    Scoring needs only the tone metrics, so the text can be purged. The output copy keeps every
    row, and the result counts removed, held and retained texts per arrival date.
    """
    tables = read_tables(spark, data_dir, ["transcripts", "calls", "privacy_requests"])
    output_dir = output_dir or scratch_path(spark, "retention")
    return expire_texts(*tables.values(), output_dir, retention_days)
