"""Build the data quality report for a cleaning run: evidence tables, totals and JSON output."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, Row

from shiftgauge.functions.sql import sum_of
from shiftgauge.operators.frames import (
    sum_by_key,
    aggregate,
    with_columns,
    create_small_df,
    materialize_report,
    union_all,
)
from shiftgauge.quality.census import FeedProfile, cell_faults, profile_feeds
from shiftgauge.quality.cleaning import CleanFeeds
from shiftgauge.quality.outliers import IQR_MULTIPLIER, build_outlier_report
from shiftgauge.quality.rejects import REASONS, count_removals
from shiftgauge.quality.relationships import WARNING_CHECKS, check_relationships
from shiftgauge.schema import FEEDS, MISSING_MARKERS, ColumnType
from shiftgauge.session import run_concurrently, map_concurrently
from shiftgauge.sources.tables import Feeds

QUALITY_REPORT = "quality_report.json"
EVIDENCE_TABLES = (
    "cell_faults",
    "removals",
    "imputation",
    "remaining_gaps",
    "outliers",
    "relationships",
)

PASSED = "passed"
PASSED_WITH_WARNINGS = "passed_with_warnings"

_COLUMN_KEYS = ["table_name", "column_name"]
_POLICY = {
    "missing_markers": list(MISSING_MARKERS),
    "missing_required_value": "the row is dropped",
    "repeated_row_or_key": "the row with the smallest row_no is kept",
    "gap_in_number_or_date": "filled with the median",
    "gap_in_text_or_flag": "filled with the commonest value",
    "unknown_agent_or_missing_partner": "the row is dropped",
    "outlier": "counted and kept",
}


def _count_missing_cells(cleaned: CleanFeeds) -> DataFrame:
    """Count missing ``cells`` per feed, drop reason and column, joined with imputation details."""
    imputation_rows = [
        (
            name,
            fill.rule.name,
            fill.value is not None,
            fill.strategy,
            fill.number,
            fill.text,
        )
        for name in cleaned.raw
        for fill in cleaned.fills[name]
    ]
    schema = (
        "table_name string, column_name string, has_fill boolean, "
        "strategy string, number_value double, text_value string"
    )
    null_counts = cleaned.tallies.selectExpr(
        "table_name", "fate", "explode(gaps) AS (column_name, cells)"
    )
    return null_counts.filter("cells > 0").join(
        create_small_df(cleaned.spark, imputation_rows, schema), _COLUMN_KEYS
    )


def summarize_imputation(cleaned: CleanFeeds) -> DataFrame:
    """Return the imputed cell count, strategy and fill value for each imputed column."""
    fill_columns = ["strategy", "number_value", "text_value"]
    imputed_counts = aggregate(
        _count_missing_cells(cleaned).filter("has_fill"),
        _COLUMN_KEYS + fill_columns,
        filled_cells="sum(cells)",
    )
    return imputed_counts.select(*_COLUMN_KEYS, "filled_cells", *fill_columns)


def remaining_gaps(cleaned: CleanFeeds) -> DataFrame:
    """Count cells still missing after cleaning, which only occurs in all-null date columns."""
    unimputed_counts = _count_missing_cells(cleaned).filter(
        "fate IS NULL AND NOT has_fill"
    )
    return unimputed_counts.selectExpr(*_COLUMN_KEYS, "cells AS missing_cells")


def gather_evidence(
    cleaned: CleanFeeds, profile: FeedProfile, iqr_multiplier: float = IQR_MULTIPLIER
) -> dict[str, DataFrame]:
    """Compute the ``EVIDENCE_TABLES`` concurrently. Each has at most one row per feed column."""
    reports = {
        "cell_faults": profile.cell_faults,
        "removals": count_removals(cleaned, profile),
        "imputation": summarize_imputation(cleaned),
        "remaining_gaps": remaining_gaps(cleaned),
        "relationships": check_relationships(cleaned),
    }
    evidence, outliers = run_concurrently(
        cleaned.spark,
        lambda: map_concurrently(
            cleaned.spark, lambda name: materialize_report(reports[name]), reports
        ),
        lambda: materialize_report(
            build_outlier_report(cleaned.tables_without_text(), iqr_multiplier)
        ),
    )
    return evidence | {"outliers": outliers}


def clean_and_profile(raw_feeds: Feeds) -> tuple[CleanFeeds, FeedProfile]:
    """Clean and profile the raw feeds concurrently. A full report requires both passes."""
    spark = next(iter(raw_feeds.values())).sparkSession
    cleaned, profile = run_concurrently(
        spark, lambda: CleanFeeds(raw_feeds), lambda: profile_feeds(raw_feeds)
    )
    return cleaned, profile


def summarize_feeds(evidence: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the evidence tables to one row per feed."""
    metric_exprs = {
        "removals": [
            "input_rows",
            f"input_rows - {sum_of(REASONS)} AS output_rows",
            *REASONS,
        ],
        "cell_faults": [
            "missing_cells AS missing_before",
            "unreadable_cells + out_of_range_cells AS invalid_cells",
        ],
        "imputation": ["filled_cells"],
        "remaining_gaps": ["missing_cells AS missing_after"],
        "outliers": ["outlier_count AS outliers_reported"],
    }
    metric_dfs = [
        evidence[name].selectExpr("table_name", *exprs)
        for name, exprs in metric_exprs.items()
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return sum_by_key(combined_df.fillna(0), ["table_name"])


def quality_totals(evidence: Mapping[str, DataFrame]) -> DataFrame:
    """Return totals per feed, plus a ``total`` row that includes the overall status."""
    feed_totals = summarize_feeds(evidence).selectExpr(
        "explode(array(table_name, 'total')) AS table_name",
        "input_rows",
        "output_rows",
        "input_rows - output_rows AS removed_rows",
        "input_rows - output_rows + invalid_cells + filled_cells AS corrections",
        "outliers_reported",
    )
    check_counts = dict(evidence["relationships"].collect())
    warning_count = sum(check_counts[name] for name in WARNING_CHECKS)
    has_findings = f"corrections + outliers_reported + {warning_count} > 0"
    status_expr = f"if({has_findings}, '{PASSED_WITH_WARNINGS}', '{PASSED}')"
    return with_columns(
        sum_by_key(feed_totals, ["table_name"]),
        relationship_warnings=f"if(table_name = 'total', {warning_count}L, NULL)",
        status=f"if(table_name = 'total', {status_expr}, NULL)",
    )


def _needs_correction(column: Row) -> bool:
    """Return whether a ``cell_faults`` row reports invalid values or imputable missing values."""
    column_types = {rule.name: rule.kind for rule in FEEDS[column.table_name].rules}
    can_impute = (
        column_types[column.column_name] is not ColumnType.DATE
        or column.valid_cells > 0
    )
    missing_count = column.missing_cells + column.blank_cells
    return column.unreadable_cells + column.out_of_range_cells > 0 or (
        can_impute and missing_count > 0
    )


def _iter_finding_flags(roster: CleanFeeds, calls: CleanFeeds) -> Iterator[bool]:
    """Yield whether each quality check has findings, from cheapest to most expensive."""
    raw_feeds = roster.raw | calls.raw
    cleaned_counts = roster.row_counts | calls.row_counts
    for fills in (roster.fills | calls.fills).values():
        yield any(fill.value is not None for fill in fills)
    for name, raw_df in raw_feeds.items():
        yield raw_df.count() > cleaned_counts[name]
    yield any(count for _, count in check_relationships(roster).collect())
    cleaned_tables = roster.tables_without_text() | calls.tables_without_text()
    referenced_ids = union_all(
        cleaned_tables[name].select("agent_id")
        for name in ("timeoff", "calls", "daily_labels")
    )
    yield not referenced_ids.distinct().join(
        cleaned_tables["agents"], "agent_id", "left_anti"
    ).isEmpty()
    yield any(
        column.outlier_count
        for column in build_outlier_report(cleaned_tables).collect()
    )
    yield any(map(_needs_correction, cell_faults(raw_feeds).collect()))


def quality_status(roster: CleanFeeds, calls: CleanFeeds) -> str:
    """Return the status a full quality report would have, without rerunning cleaning.

    ``calls`` holds calls and transcripts and ``roster`` the other feeds, each with at least their
    screened columns. Short-circuits on the first finding, such as an imputed value. Only if all
    other checks pass are the raw feeds rescanned for errors in the columns that cleaning pruned.
    """
    return PASSED_WITH_WARNINGS if any(_iter_finding_flags(roster, calls)) else PASSED


def build_quality_report(
    raw_feeds: Feeds,
    evidence: Mapping[str, DataFrame],
    totals: DataFrame,
    iqr_multiplier: float,
) -> dict[str, Any]:
    """Build the nested JSON report. Collected tables have at most one row per declared column."""
    rows_by_table = {
        name: [row.asDict() for row in table.collect()]
        for name, table in {**evidence, "totals": totals}.items()
    }

    def get_feed_rows(table: str, feed: str) -> list[dict[str, Any]]:
        return [
            {
                key: value
                for key, value in row.items()
                if key != "table_name" and value is not None
            }
            for row in rows_by_table[table]
            if row["table_name"] == feed
        ]

    def index_by_column(table: str, feed: str) -> dict[str, Any]:
        return {row.pop("column_name"): row for row in get_feed_rows(table, feed)}

    def build_feed_report(feed: str) -> dict[str, Any]:
        (removal_counts,) = get_feed_rows("removals", feed)
        return get_feed_rows("totals", feed)[0] | {
            "extra_columns": sorted(FEEDS[feed].extra_columns(raw_feeds[feed].columns)),
            "removed_by_reason": {reason: removal_counts[reason] for reason in REASONS},
            "cells": index_by_column("cell_faults", feed),
            "filled": index_by_column("imputation", feed),
            "missing_after": index_by_column("remaining_gaps", feed),
            "outliers": index_by_column("outliers", feed),
        }

    overall_totals = get_feed_rows("totals", "total")[0]
    return {
        "report_version": 1,
        "status": overall_totals.pop("status"),
        "policy": _POLICY | {"iqr_multiplier": iqr_multiplier},
        "tables": {feed: build_feed_report(feed) for feed in raw_feeds},
        "relationships": {
            row["check_name"]: row["amount"] for row in rows_by_table["relationships"]
        },
        "totals": overall_totals,
    }
