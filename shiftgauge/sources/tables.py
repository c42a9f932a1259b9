"""Locate and read the input tables in a data directory.

A data directory contains ``<name>.parquet`` for each table, as a file or a directory of files. The
output directory of a job, such as preprocessing or erasure, is also a valid data directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shiftgauge.errors import DataError, raise_if_any
from shiftgauge.operators.checks import check_missing_columns
from shiftgauge.schema import FEEDS, MISSING_MARKERS, ROW_NO
from shiftgauge.session import map_concurrently
from shiftgauge.sources import files
from shiftgauge.sources.csv_files import read_csv, write_csv
from shiftgauge.sources.journal import Journal

Feeds = Mapping[str, DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    journal = Journal(spark, data_dir)
    if name in journal.tables:
        return journal.latest.table(name)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple tables from a data directory concurrently."""
    return map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def load_feeds(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] = FEEDS,
    null_markers: Sequence[str] = MISSING_MARKERS,
    *,
    add_row_no: bool = True,
) -> Feeds:
    """Load each raw feed from its Parquet table, falling back to ``<name>.csv``.

    Raises a single error listing all missing or unreadable inputs and missing required columns.
    ``null_markers`` are the CSV values to read as null. Disable ``add_row_no`` for incremental
    loads, where row numbers would otherwise restart at 1 for each load.
    """
    file_names = files.children(spark, str(data_dir))
    published_tables = Journal(spark, data_dir).tables
    errors: list[str] = []

    def load_feed(name: str) -> DataFrame | None:
        try:
            if name in published_tables or f"{name}.parquet" in file_names:
                df = read_table(spark, data_dir, name)
            elif f"{name}.csv" in file_names:
                df = read_csv(
                    spark, f"{data_dir}/{name}.csv", null_markers, add_row_no=add_row_no
                )
            else:
                errors.append(f"{name} is absent from {data_dir}")
                return None
        except (DataError, PySparkException, Py4JJavaError) as error:
            cause = str(getattr(error, "java_exception", error)).partition("\n")[0]
            errors.append(f"{name} is unreadable ({cause})")
            return None
        errors.extend(check_missing_columns(df, [ROW_NO, *FEEDS[name].columns], name))
        return df

    feeds = map_concurrently(spark, load_feed, names)
    raise_if_any(sorted(errors))
    return feeds


def export_published(journal: Journal, output_dir: str) -> None:
    """Export a job's tables as ``<table>.csv`` to a new directory and copy its JSON documents."""
    spark, entry = journal.spark, journal.latest
    if len(journal.entries) > 1:
        raise DataError(
            f"{journal.root} is updated in parts; save the result of its query"
        )
    if files.children(spark, str(output_dir)):
        raise DataError(f"{output_dir} is not empty; choose a new destination")

    def export_table(name: str) -> None:
        write_csv(entry.table(name), f"{output_dir}/{name}.csv")

    map_concurrently(spark, export_table, journal.tables)
    for name in files.children(spark, entry.path()):
        if name.endswith(".json"):
            files.write_document(spark, f"{output_dir}/{name}", entry.document(name))
