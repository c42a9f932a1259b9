"""Parse raw cells into typed values. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StringType

from shiftgauge.functions.cells import PARSERS, is_missing, is_valid
from shiftgauge.functions.sql import all_of, all_not_null, identifier
from shiftgauge.operators.frames import filter_without_pushdown
from shiftgauge.schema import ColumnRule, Feed, ColumnType


def missing_flag(column: str) -> str:
    """Return the name of the missing-value flag that ``parse_cells`` adds for a declared column."""
    return f"_missing_{column}"


def _is_integer_id(raw_df: DataFrame, rule: ColumnRule) -> bool:
    return rule.kind is ColumnType.ID and isinstance(
        raw_df.schema[rule.name].dataType, IntegralType
    )


def _parse_exprs(raw_df: DataFrame, rule: ColumnRule) -> tuple[str, str]:
    """Return the SQL expressions for a column's typed value and missing-value flag."""
    if _is_integer_id(raw_df, rule):
        return f"bigint({rule.name})", f"{rule.name} IS NULL"
    string_expr = f"string({rule.name})"
    return PARSERS[rule.kind](string_expr), is_missing(string_expr)


def typed_value_expr(raw_df: DataFrame, feed: Feed, column: str) -> str:
    """Return the SQL expression that parses a declared column, without range validation."""
    return _parse_exprs(raw_df, feed.rules[feed.columns.index(column)])[0]


def _get_present_rules(df: DataFrame, feed: Feed) -> list[ColumnRule]:
    """Return the rules for columns present in ``df``, as callers may prune unused columns."""
    return [rule for rule in feed.rules if rule.name in df.columns]


def _get_undeclared_columns(df: DataFrame, feed: Feed) -> list[str]:
    return [name for name in df.columns if name not in feed.columns]


def parse_cells(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the declared columns and flag missing values, without range validation."""
    select_exprs = [identifier(name) for name in _get_undeclared_columns(raw_df, feed)]
    for rule in _get_present_rules(raw_df, feed):
        value_expr, missing_expr = _parse_exprs(raw_df, rule)
        select_exprs += [
            f"{value_expr} AS {rule.name}",
            f"{missing_expr} AS {missing_flag(rule.name)}",
        ]
    return raw_df.selectExpr(*select_exprs)


def nullify_invalid_values(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Set out-of-range values in ``parse_cells`` output to null and drop the missing-value flags.

    In undeclared string columns, only missing-value markers are converted to null.
    """
    df = parsed_df.drop(*map(missing_flag, feed.columns))

    def build_undeclared_expr(name: str) -> str:
        column = identifier(name)
        is_string = isinstance(df.schema[name].dataType, StringType)
        return (
            f"if({is_missing(column)}, NULL, {column}) AS {column}"
            if is_string
            else column
        )

    declared_exprs = [
        (
            f"if({is_valid(rule.name, rule)}, {rule.name}, NULL) AS {rule.name}"
            if rule.is_restricted
            else rule.name
        )
        for rule in _get_present_rules(df, feed)
    ]
    return df.selectExpr(
        *declared_exprs, *map(build_undeclared_expr, _get_undeclared_columns(df, feed))
    )


def read_values(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse all rows, setting missing, unparseable and out-of-range values to null."""
    return nullify_invalid_values(parse_cells(raw_df, feed), feed)


def filter_complete_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the parsed rows that have a valid value in every required column.

    Integer-typed ids are filtered at scan time; other required columns are checked after parsing.
    """
    required_rules = [rule for rule in feed.rules if rule.name in feed.required]
    id_predicate = all_of(
        is_valid(rule.name, rule)
        for rule in required_rules
        if _is_integer_id(raw_df, rule)
    )
    parsed_columns = [
        rule.name for rule in required_rules if not _is_integer_id(raw_df, rule)
    ]
    parsed_df = read_values(raw_df.filter(id_predicate), feed)
    return (
        filter_without_pushdown(parsed_df, all_not_null(parsed_columns))
        if parsed_columns
        else parsed_df
    )
