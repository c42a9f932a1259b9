"""Load accepted uploads and append their records to the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.functions import csv_text
from shiftgauge.functions.cells import is_missing, parse_number
from shiftgauge.functions.sql import case_when, constant
from shiftgauge.operators.frames import union_table_reports, with_columns
from shiftgauge.operators.lookup import Lookup
from shiftgauge.operators.ordered import add_running_totals
from shiftgauge.schema import RECEIVED_AT, ROW_NO, Feed, ColumnType
from shiftgauge.sources import files
from shiftgauge.sources.scratch import materialize
from shiftgauge.sources.tables import Feeds, read_table
from shiftgauge.uploads.intake import ACCEPTED, inspect_uploads


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``uploads`` table, falling back to the CSV files under ``<site>/<feed>/``.

    For CSV files, ``upload_id`` is a hash of the site, feed and file name, and ``uploaded_at`` is
    the file's modification time.
    """
    if files.exists(spark, f"{folder}/uploads.parquet"):
        return read_table(spark, folder, "uploads")
    options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
    csv_files = spark.read.format("binaryFile").options(**options).load(str(folder))
    return csv_files.selectExpr(
        "xxhash64(substring_index(path, '/', -3)) AS upload_id",
        "modificationTime AS uploaded_at",
        "split_part(path, '/', -3) AS site",
        "split_part(path, '/', -2) AS feed",
        "string(content) AS content",
    )


def number_records(
    uploads: DataFrame, validation_results: DataFrame, raw_feeds: Feeds
) -> DataFrame:
    """Return each record of the accepted uploads with a ``cells`` map and a new ``row_no``.

    Row numbers continue from each feed's maximum, ordered by upload time, upload id and position in
    the file. They are derived from per-file record counts, so no records are sorted or shuffled.
    """
    max_row_numbers = union_table_reports(
        {
            name: df.selectExpr(f"nvl(max({ROW_NO}), 0)")
            for name, df in raw_feeds.items()
        }
    )
    base_offset = case_when(
        {
            f"feed = {constant(name)}": f"{max_row_no}L"
            for name, max_row_no in max_row_numbers.collect()
        }
    )
    accepted = validation_results.filter(F.col("status") == ACCEPTED)
    running_counts = add_running_totals(
        accepted, ["feed"], ["uploaded_at", "upload_id"], ["record_count"]
    )
    offsets = running_counts.selectExpr(
        "upload_id", f"{base_offset} + running_record_count - record_count AS before"
    )
    uploads_with_offsets = Lookup(
        materialize(offsets, "upload-offsets"), "upload_id"
    ).attach(uploads)
    file_columns = "upload_id", "uploaded_at", "feed", "before", "header"
    records = inspect_uploads(uploads_with_offsets).selectExpr(
        *file_columns, "posexplode(records) AS (index, record)"
    )
    parsed_records = with_columns(records, fields=csv_text.fields("record"))
    values_expr = (
        f"zip_with(header, fields, (name, field) -> {csv_text.unquote_field('field')})"
    )
    return parsed_records.selectExpr(
        "upload_id",
        "index + 1L AS record_no",
        "feed AS table_name",
        f"before + index + 1 AS {ROW_NO}",
        f"uploaded_at AS {RECEIVED_AT}",
        f"map_from_arrays(header, {values_expr}) AS cells",
    )


def append_records(raw_df: DataFrame, feed: Feed, records: DataFrame) -> DataFrame:
    """Append a feed's numbered records to its raw table, loading only the declared columns."""
    id_columns = [rule.name for rule in feed.rules if rule.kind is ColumnType.ID]
    cell_exprs = {name: f"cells[{constant(name)}]" for name in feed.columns}
    feed_records = records.filter(F.col("table_name") == feed.name)
    feed_records = with_columns(
        feed_records,
        **{
            name: f"if({is_missing(cell)}, NULL, {cell})"
            for name, cell in cell_exprs.items()
        },
    )
    feed_records = with_columns(
        feed_records, **{name: parse_number(name) for name in id_columns}
    )
    feed_records = with_columns(
        feed_records,
        **{
            name: f"if({name} = floor({name}), bigint({name}), NULL)"
            for name in id_columns
        },
    )
    loaded_columns = {ROW_NO, RECEIVED_AT, *feed.columns}
    columns = (
        (F.col(field.name) if field.name in loaded_columns else F.lit(None)).cast(
            field.dataType
        )
        for field in raw_df.schema
    )
    return raw_df.union(feed_records.select(*columns))
