"""Lightweight profiling of the raw feeds, before any filtering or imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftgauge.functions.sql import constant
from shiftgauge.operators.frames import aggregate, union_table_reports, explode_variants
from shiftgauge.quality.reading import read_values
from shiftgauge.schema import CALLS, FEEDS, Feed
from shiftgauge.sources.tables import Feeds

# Theta sketches keep 2**15 hashes: exact up to that many values, about 0.6% error beyond.
_SKETCH_BITS = 15


def profile_csv_load(tables: Feeds) -> DataFrame:
    """Count the rows, nulls and characters in each declared column of the loaded CSV feeds."""

    def profile_table(df: DataFrame, feed: Feed) -> DataFrame:
        variants = [
            {
                "column_name": constant(name),
                "row_count": "count(*)",
                "missing_cells": f"count_if({name} IS NULL)",
                "present_characters": f"coalesce(sum(length({name})), 0)",
            }
            for name in feed.columns
        ]
        return explode_variants(df, [], variants)

    return union_table_reports(
        {name: profile_table(df, FEEDS[name]) for name, df in tables.items()}
    )


def estimate_distinct_counts(raw_calls: DataFrame) -> DataFrame:
    """Count rows and estimate distinct agents and calls, per day and for ``all`` days combined.

    The daily sketches are merged for the overall row. A theta sketch keeps the smallest hashes it
    has seen, so the estimates are unaffected by row order or duplicate delivery.
    """
    id_columns = {"approx_agents": "agent_id", "approx_calls": "call_id"}
    daily_sketches = aggregate(
        read_values(raw_calls, CALLS).filter("call_date IS NOT NULL"),
        ["string(call_date) AS day_label"],
        row_count="count(*)",
        **{
            name: f"theta_sketch_agg({column}, {_SKETCH_BITS})"
            for name, column in id_columns.items()
        },
    )
    merge_exprs = {"row_count": "coalesce(sum(row_count), 0)"} | {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS}))"
        for name in id_columns
    }
    daily_counts = aggregate(daily_sketches, ["day_label"], **merge_exprs)
    return daily_counts.unionByName(
        aggregate(daily_sketches, [], day_label="'all'", **merge_exprs)
    )
