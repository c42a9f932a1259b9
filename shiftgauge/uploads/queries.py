"""Predefined queries over the ``uploads`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.sources.scratch import scratch_path
from shiftgauge.sources.tables import read_table
from shiftgauge.uploads import intake


def upload_schema_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each file's format and columns, and quarantine the rejected files.

    A file is rejected for an unknown feed, empty content, malformed CSV or a missing column.
    Rejected files never block other files. The schema hash ignores column order.
    """
    uploads = read_table(spark, data_dir, "uploads")
    return intake.publish_upload_validation(
        uploads, output_dir or scratch_path(spark, "uploads")
    )


def upload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of accepted files as untrusted strings, keyed by record and header name.

    The long format supports files with any column order or with extra columns. Missing-value
    markers and cells absent from short records become null; all other values are unchanged.
    """
    return intake.explode_accepted_cells(read_table(spark, data_dir, "uploads"))


def upload_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between consecutive files from the same sender and feed.

    Lists each file whose set of column names differs from that of the sender's previous readable
    file, along with the added and removed names. This flags a changed export before it causes data
    quality problems.
    """
    return intake.detect_header_changes(read_table(spark, data_dir, "uploads"))
