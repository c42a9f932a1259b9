"""Helpers for building and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from shiftgauge.functions.numeric import round_half_even
from shiftgauge.functions.sql import array_of, struct_of


def named(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of output name to SQL expression."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` (empty for a global aggregate) and compute the named SQL aggregates."""
    return rows.groupBy(*map(F.expr, keys)).agg(*named(measures))


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions, in one projection."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports, labelling each with its ``table_name``."""
    return union_all(
        report.select(F.lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_report(report: DataFrame) -> DataFrame:
    """Collect a report into a local DataFrame. Its row count must not grow with the input size."""
    return create_small_df(report.sparkSession, report.collect(), report.schema)


def round_doubles(rows: DataFrame, places: int, tolerance: float = 1e-12) -> DataFrame:
    """Round every double column half to even, as the last step of a report."""
    doubles = [
        field.name for field in rows.schema if isinstance(field.dataType, DoubleType)
    ]
    return with_columns(
        rows, **{name: round_half_even(name, places, tolerance) for name in doubles}
    )


def explode_variants(
    rows: DataFrame, id_columns: Sequence[str], variants: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per variant, a mapping of output name to SQL expression.

    If the expressions are aggregates, the result is one row per variant, computed in a single pass.
    """
    return rows.selectExpr(*id_columns, f"inline({array_of(map(struct_of, variants))})")


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns without evaluating them twice.

    Spark pushes a ``where`` below the projection by inlining a column's full expression at every
    reference. Exploding an array of zero or one elements filters without predicate pushdown.
    """
    return with_columns(
        rows, _kept=f"explode(if({condition}, array(true), NULL))"
    ).drop("_kept")


def sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    sums = {name: f"sum({name})" for name in rows.columns if name not in keys}
    return aggregate(rows, keys, **sums)
