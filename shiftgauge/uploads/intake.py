"""Validate uploads, parse their cells and detect schema drift in their headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.functions import csv_text
from shiftgauge.functions.cells import is_missing
from shiftgauge.functions.hashing import hash_column_names
from shiftgauge.functions.sql import call, case_when, constant, string_array
from shiftgauge.operators.checks import require_columns
from shiftgauge.operators.frames import with_columns, filter_without_pushdown
from shiftgauge.operators.ordered import add_previous_row
from shiftgauge.schema import FEEDS
from shiftgauge.sources.journal import Journal
from shiftgauge.sources.scratch import materialize

ACCEPTED = "accepted"
VALIDATION_TABLE = "upload_verdicts"

_UPLOAD_COLUMNS = ("upload_id", "uploaded_at", "site", "feed", "content")
_HAS_HEADER = f"status IN ('{ACCEPTED}', 'missing_columns')"


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Add each file's ``status``, ``header``, ``records`` and ``missing_required`` columns.

    Each file is validated within its own row, so an invalid file cannot affect the others.
    """
    require_columns(uploads, _UPLOAD_COLUMNS, "uploads")
    expected_column_cases = {
        f"feed = {constant(name)}": string_array(sorted(feed.columns))
        for name, feed in FEEDS.items()
    }
    df = with_columns(
        uploads,
        text=csv_text.strip_byte_order_mark("coalesce(content, '')"),
        declared=case_when(expected_column_cases),
    )
    df = with_columns(
        df,
        lines=f"if({csv_text.has_valid_quoting('text')}, {csv_text.records('text')}, NULL)",
    )
    df = with_columns(
        df,
        header=f"transform({csv_text.fields('get(lines, 0)')}, f -> {csv_text.unquote_field('f')})",
        records="slice(lines, 2, array_size(lines))",
    )
    has_extra_fields = (
        f"exists(records, line -> size({csv_text.fields('line')}) > size(header))"
    )
    status = f"""CASE
        WHEN declared IS NULL THEN 'unknown_feed'
        WHEN NOT is_valid_utf8(content) THEN 'not_utf8'
        WHEN array_size(lines) = 0 THEN 'empty'
        WHEN lines IS NULL OR header != array_distinct(header) OR {has_extra_fields} THEN 'malformed'
        WHEN size(array_except(declared, header)) > 0 THEN 'missing_columns'
        ELSE '{ACCEPTED}'
    END"""
    df = with_columns(
        df, status=status, missing_required="array_except(declared, header)"
    )
    return df.drop("text", "lines")


def upload_verdicts(uploads: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return each upload's validation status, with schema details if its header is readable.

    ``extra_exprs`` are additional SQL expressions to select from the inspected uploads.
    """
    detail_exprs = {
        "record_count": "bigint(size(records))",
        "column_count": "size(header)",
        "columns_sha256": hash_column_names("header"),
        "missing_required": "missing_required",
        "extra_columns": "sort_array(array_except(header, declared))",
    }
    return inspect_uploads(uploads).selectExpr(
        "upload_id",
        "status",
        *(
            f"if({_HAS_HEADER}, {expr}, NULL) AS {name}"
            for name, expr in detail_exprs.items()
        ),
        *extra_exprs,
    )


def validate_uploads(uploads: DataFrame, *extra_exprs: str) -> dict[str, DataFrame]:
    """Return validation results, including ``extra_exprs``, and a quarantine of rejected files.

    The files are read once and never shuffled.
    """
    rejected_expr = f"if(status != '{ACCEPTED}', {call('struct', _UPLOAD_COLUMNS)}, NULL) AS refused"
    results_df = materialize(
        upload_verdicts(uploads, *extra_exprs, rejected_expr), "upload-verdicts"
    )
    rejected_df = results_df.filter(F.col("status") != ACCEPTED).selectExpr(
        "refused.*", "status AS rejection_reason", "missing_required"
    )
    return {
        VALIDATION_TABLE: results_df.drop("refused"),
        "refused_uploads": rejected_df,
    }


def publish_upload_validation(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Publish the validation and quarantine tables, and return the validation results."""
    return Journal(uploads.sparkSession, output_dir).replace(validate_uploads(uploads))[
        VALIDATION_TABLE
    ]


def explode_accepted_cells(uploads: DataFrame) -> DataFrame:
    """Explode accepted files into one row per record and header column; missing cells are null."""
    accepted_df = filter_without_pushdown(
        inspect_uploads(uploads), f"status = '{ACCEPTED}'"
    )
    records = accepted_df.selectExpr(
        "upload_id", "feed", "header", "posexplode(records) AS (record_index, record)"
    )
    cells = records.selectExpr(
        "upload_id",
        "record_index + 1L AS record_no",
        "feed",
        f"inline(arrays_zip(header, {csv_text.fields('record')})) AS (column_name, field)",
    )
    cells = with_columns(cells, cell=csv_text.unquote_field("field"))
    cell_expr = f"if({is_missing('cell')}, NULL, cell) AS cell"
    return cells.selectExpr("upload_id", "record_no", "column_name", "feed", cell_expr)


def detect_header_changes(uploads: DataFrame) -> DataFrame:
    """Return uploads whose column set differs from the previous one for the same site and feed."""
    readable_df = filter_without_pushdown(
        inspect_uploads(uploads), _HAS_HEADER
    ).selectExpr(
        "upload_id", "uploaded_at", "site", "feed", "sort_array(header) AS names"
    )
    headers = materialize(readable_df, "upload-headers")
    with_previous_df = add_previous_row(
        headers, ["site", "feed"], ["uploaded_at", "upload_id"], ["upload_id", "names"]
    )
    return with_previous_df.filter("names != previous.names").selectExpr(
        "upload_id",
        "site",
        "feed",
        "previous.upload_id AS previous_upload_id",
        "array_except(names, previous.names) AS added_columns",
        "array_except(previous.names, names) AS removed_columns",
    )
