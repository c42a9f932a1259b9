"""Count invalid cells and exact duplicate rows in the raw feeds in a single pass."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from shiftgauge.functions.cells import is_valid
from shiftgauge.functions.hashing import hash_halves
from shiftgauge.functions.sql import all_not_null, identifier, sum_of, string_at
from shiftgauge.operators.frames import (
    aggregate,
    with_columns,
    create_small_df,
    union_all,
)
from shiftgauge.quality.reading import missing_flag, parse_cells, nullify_invalid_values
from shiftgauge.schema import FEEDS, ROW_NO, ColumnRule, Feed, ColumnType
from shiftgauge.sources.scratch import materialize
from shiftgauge.sources.tables import Feeds

CELL_CLASSES = (
    "missing_cells",
    "blank_cells",
    "unreadable_cells",
    "out_of_range_cells",
    "valid_cells",
)

# Deduplication key: rows match on these columns exactly when their parsed values are equal.
VERSION_COLUMNS = ["is_complete", "high", "low"]

_TABLE_NAME = f"{string_at(FEEDS, 'feed')} AS table_name"


def cell_class_conditions(rule: ColumnRule) -> dict[str, str]:
    """Return SQL predicates that assign each cell from ``parse_cells`` to exactly one class."""
    missing = missing_flag(rule.name)
    valid = is_valid(rule.name, rule)
    parsed_as_null = f"({rule.name} IS NULL AND NOT {missing})"
    is_text = rule.kind is ColumnType.TEXT
    return {
        "missing_cells": missing,
        "blank_cells": parsed_as_null if is_text else "false",
        "unreadable_cells": "false" if is_text else parsed_as_null,
        "out_of_range_cells": f"({rule.name} IS NOT NULL AND NOT {valid})",
        "valid_cells": valid,
    }


def _class_digit_expr(rule: ColumnRule) -> str:
    """Build a SQL expression for the index of a cell's class in ``CELL_CLASSES``.

    Each condition is checked only once to keep the generated code small: the JVM does not
    JIT-compile methods larger than 8,000 bytes.
    """
    missing, blank, unreadable, out_of_range, valid = range(len(CELL_CLASSES))
    null_class = blank if rule.kind is ColumnType.TEXT else unreadable
    in_range = is_valid(rule.name, rule) if rule.is_restricted else "true"
    present_expr = f"if({rule.name} IS NULL, {null_class}, if({in_range}, {valid}, {out_of_range}))"
    return f"if({missing_flag(rule.name)}, {missing}, {present_expr})"


def profile_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the ``row_no``, ``VERSION_COLUMNS`` and fault ``pattern`` of each raw row.

    The pattern has one decimal digit per declared column: the index of that cell's class in
    ``CELL_CLASSES``.
    """
    pattern_expr = sum_of(
        f"{_class_digit_expr(rule)} * {10**index}"
        for index, rule in enumerate(feed.rules)
    )
    cleaned_df = nullify_invalid_values(
        with_columns(parse_cells(raw_df, feed), _pattern=pattern_expr), feed
    )
    hash_columns = map(identifier, feed.columns + feed.extra_columns(raw_df.columns))
    return cleaned_df.selectExpr(
        ROW_NO,
        "_pattern AS pattern",
        f"{all_not_null(feed.required)} AS is_complete",
        *(
            f"{hash_expr} AS {alias}"
            for alias, hash_expr in hash_halves(hash_columns).items()
        ),
    )


def _profile_all_rows(raw_feeds: Feeds) -> DataFrame:
    """Union the row profiles of all feeds.

    Each feed is encoded as its index in ``FEEDS`` to reduce shuffle size.
    """
    return union_all(
        with_columns(
            profile_rows(raw_df, FEEDS[name]), feed=str(list(FEEDS).index(name))
        )
        for name, raw_df in raw_feeds.items()
    )


def _count_cells_by_class(patterns: DataFrame, names: Iterable[str]) -> DataFrame:
    place_values = [
        (name, column, 10**index)
        for name in names
        for index, column in enumerate(FEEDS[name].columns)
    ]
    schema = "table_name string, column_name string, unit int"
    cells_df = create_small_df(patterns.sparkSession, place_values, schema).join(
        patterns, "table_name", "left"
    )
    count_exprs = {
        cell_class: f"sum(if(pattern DIV unit % 10 = {digit}, copies, 0))"
        for digit, cell_class in enumerate(CELL_CLASSES)
    }
    return aggregate(cells_df, ["table_name", "column_name"], **count_exprs)


def cell_faults(raw_feeds: Feeds) -> DataFrame:
    """Count the cells in each class, grouped by feed and declared column."""
    patterns = aggregate(
        _profile_all_rows(raw_feeds), [_TABLE_NAME, "pattern"], copies="count(*)"
    )
    return _count_cells_by_class(patterns, raw_feeds)


class FeedProfile(NamedTuple):
    """Cell-level and row-level data quality counts.

    ``cell_faults`` holds the cell counts by class. ``row_counts`` holds each feed's total rows
    (``input_rows``), complete rows (``complete``) and distinct complete rows (``different``).
    """

    cell_faults: DataFrame
    row_counts: DataFrame


def profile_feeds(raw_feeds: Feeds) -> FeedProfile:
    """Profile the feeds in a single scan, counting rows by both fault pattern and version."""
    grouping_sets = [["feed", "pattern"], ["feed", *VERSION_COLUMNS]]
    counts_df = (
        _profile_all_rows(raw_feeds)
        .groupingSets(grouping_sets, "feed", "pattern", *VERSION_COLUMNS)
        .count()
    )
    totals_df = aggregate(
        counts_df,
        [_TABLE_NAME, "pattern", "is_complete"],
        copies="sum(count)",
        versions="count(*)",
    )
    materialized_df = materialize(totals_df, "census")
    row_counts_df = aggregate(
        materialized_df.filter("pattern IS NULL"),
        ["table_name"],
        input_rows="sum(copies)",
        complete="sum(if(is_complete, copies, 0))",
        different="sum(if(is_complete, versions, 0))",
    )
    return FeedProfile(_count_cells_by_class(materialized_df, raw_feeds), row_counts_df)
