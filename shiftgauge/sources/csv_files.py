"""Read and write CSV exports. Input is treated as untrusted text and record order is preserved.

The same read path is used regardless of file size or how a file is split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.errors import DataError, raise_if_any
from shiftgauge.functions import csv_text
from shiftgauge.functions.sql import identifier
from shiftgauge.operators.frames import aggregate, with_columns
from shiftgauge.operators.lookup import Lookup
from shiftgauge.operators.ordered import add_running_totals
from shiftgauge.schema import MISSING_MARKERS, RECEIVED_AT, ROW_NO
from shiftgauge.sources.csv_lines import POSITION_EXPR, read_records
from shiftgauge.sources.scratch import TEXT_COMPRESSION, materialize, materialize_result

_METADATA_TYPES = {ROW_NO: "bigint", RECEIVED_AT: "timestamp"}

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files that ``read_csv`` can read losslessly.

    Array, map and struct columns are serialized as JSON because CSV has no nested types.
    """
    nested_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    serialized_df = rows.withColumns(
        {name: F.to_json(identifier(name)) for name in nested_columns}
    )
    serialized_df.write.options(**_DIALECT, header=True).csv(path)


def _parse_records(spark: SparkSession, path: str) -> DataFrame:
    return read_records(spark, path).selectExpr(
        "file",
        f"{POSITION_EXPR} AS place",
        f"{csv_text.is_unambiguous('record')} AS is_unambiguous",
        f"{csv_text.fields('record')} AS fields",
    )


def _get_header_records(records: DataFrame) -> DataFrame:
    """Return the records from each file's first line that contains any.

    Spark sorts all rows to compute ``min`` of a struct, so take a numeric minimum per block first.
    """
    blocks_df = aggregate(
        records, ["file", "place.block AS block"], tick="min(place.tick)"
    )
    first_lines_df = aggregate(
        blocks_df, ["file"], line="min(struct(file, block, tick))"
    ).drop("file")
    keyed_df = with_columns(records, line="struct(file, place.block, place.tick)")
    return Lookup(materialize(first_lines_df, "csv-first-lines"), "line").attach(
        keyed_df, "left_semi"
    )


def _resolve_column_names(headers_df: DataFrame) -> list[str]:
    """Return column names, using ``_c<index>`` for blanks and ``<name>.<index>`` for duplicates."""
    unquoted_df = headers_df.selectExpr(
        f"transform(fields, field -> {csv_text.unquote_field('field')}) AS names"
    )
    header, max_header = unquoted_df.selectExpr("min(names)", "max(names)").first()
    if header is None or header != max_header:
        raise DataError(
            "there is no header" if header is None else "the files' headers differ"
        )
    names: list[str] = []
    for index, name in enumerate(header):
        is_duplicate = name.lower() in map(str.lower, names)
        names.append(f"{name}.{index}" if is_duplicate else name or f"_c{index}")
    return names


def _add_record_numbers(records: DataFrame) -> DataFrame:
    """Add a 1-based ``number`` column. Avoids shuffling records when each line is one record."""
    records = with_columns(records, block="struct(file, place.block)")
    blocks_df = aggregate(
        records,
        ["block"],
        size="count(*)",
        first_tick="min(place.tick)",
        is_plain="max(place.part) = 0 AND max(place.tick) - min(place.tick) + 1 = count(*)",
    )
    blocks_df = materialize(
        add_running_totals(blocks_df, [], ["block"], ["size"]), "csv-blocks"
    )
    block_row_number = "row_number() OVER (PARTITION BY block ORDER BY place)"
    if blocks_df.filter("NOT is_plain").isEmpty():
        block_row_number = "place.tick - first_tick + 1"
    return with_columns(
        Lookup(blocks_df, "block").attach(records),
        number=f"running_size - size + {block_row_number}",
    )


def _describe_data_loss(records: DataFrame, cells: dict[str, Column]) -> list[str]:
    """Return error messages for records that cannot be loaded without data loss."""
    violation_aggs = {
        "have too many cells": F.count_if(F.size("fields") > len(cells)),
        "have text after a closing quote": F.count_if(~F.col("is_unambiguous")),
    }
    if ROW_NO in cells:
        distinct_row_no_count = F.count_distinct(
            cells[ROW_NO].try_cast(_METADATA_TYPES[ROW_NO])
        )
        violation_aggs[f"have a missing, unreadable or repeated {ROW_NO}"] = (
            F.count("*") - distinct_row_no_count
        )
    if RECEIVED_AT in cells:
        valid_timestamp_count = F.count(
            cells[RECEIVED_AT].try_cast(_METADATA_TYPES[RECEIVED_AT])
        )
        violation_aggs[f"have an unreadable {RECEIVED_AT}"] = (
            F.count(cells[RECEIVED_AT]) - valid_timestamp_count
        )
    counts = records.agg(*violation_aggs.values()).first()
    return [
        f"{count} records {violation}"
        for violation, count in zip(violation_aggs, counts)
        if count
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    markers: Sequence[str] = MISSING_MARKERS,
    *,
    add_row_no: bool = True,
) -> DataFrame:
    """Read a CSV file or directory as string columns, converting ``markers`` to null.

    Extra columns are kept, stray quotes are literal, and short records are padded with nulls. If the
    export has no ``row_no``, ``add_row_no`` numbers its records from 1 by file name and position.

    Input that cannot be loaded losslessly raises an error: invalid UTF-8, mismatched headers,
    records with more fields than the header, malformed quoting, a ``row_no`` that is not a unique
    integer, or an invalid ``received_at`` timestamp. The text is parsed once and materialized.
    """
    parsed_df = materialize_result(
        spark, lambda: _parse_records(spark, path), "csv-records", TEXT_COMPRESSION
    )
    first_records_df = aggregate(
        _get_header_records(parsed_df),
        ["file"],
        header_place="min(place)",
        fields="min_by(fields, place)",
    )
    headers_df = materialize(first_records_df, "csv-headers")
    names = _resolve_column_names(headers_df)
    records = (
        Lookup(headers_df.drop("fields"), "file")
        .attach(parsed_df)
        .filter("place != header_place")
    )

    null_markers = [F.lit(marker) for marker in ("", *markers)]
    values = (
        F.expr(csv_text.unquote_field(f"get(fields, {index})"))
        for index in range(len(names))
    )
    columns = {
        name: F.when(~value.isin(null_markers), value)
        for name, value in zip(names, values)
    }
    raise_if_any(_describe_data_loss(records, columns))
    for name in _METADATA_TYPES.keys() & columns:
        columns[name] = columns[name].try_cast(_METADATA_TYPES[name])
    if add_row_no and ROW_NO not in columns:
        records, columns = (
            _add_record_numbers(records),
            {ROW_NO: F.col("number")} | columns,
        )
    return records.select(*(column.alias(name) for name, column in columns.items()))
