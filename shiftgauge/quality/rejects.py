"""Identify the raw rows that cleaning removed and their rejection reasons.

Cleaning filters a feed in successive steps: required value checks, exact deduplication, then key
deduplication. A row's rejection reason is the first step it fails.
Finding that step shuffles only row numbers and hashes, never the cell values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.functions.sql import case_when, constant, string_at
from shiftgauge.operators.frames import (
    aggregate,
    union_table_reports,
    with_columns,
    union_all,
)
from shiftgauge.operators.lookup import Lookup
from shiftgauge.quality.census import VERSION_COLUMNS, FeedProfile, profile_rows
from shiftgauge.quality.cleaning import (
    DROP_REASON,
    ORPHAN_AGENT,
    UNMATCHED_PAIR,
    CleanFeeds,
)
from shiftgauge.quality.reading import typed_value_expr
from shiftgauge.schema import FEEDS, ROW_NO, Feed
from shiftgauge.session import map_concurrently
from shiftgauge.sources.journal import Entry
from shiftgauge.sources.scratch import materialize

MISSING_REQUIRED = "missing_required"
EXACT_DUPLICATE = "exact_duplicate"
DUPLICATE_KEY = "duplicate_key"

# Ordered by cleaning step.
REASONS = (
    MISSING_REQUIRED,
    EXACT_DUPLICATE,
    DUPLICATE_KEY,
    ORPHAN_AGENT,
    UNMATCHED_PAIR,
)


def count_removals(cleaned: CleanFeeds, profile: FeedProfile) -> DataFrame:
    """Return ``input_rows`` and a removal count for each of the ``REASONS``, per ``table_name``."""
    integrity_reasons = (ORPHAN_AGENT, UNMATCHED_PAIR)
    deduplicated_counts = aggregate(
        cleaned.tallies,
        ["table_name"],
        survivors="sum(survivors)",
        **{
            reason: f"sum(if(fate = {constant(reason)}, survivors, 0))"
            for reason in integrity_reasons
        },
    )
    step_counts = profile.row_counts.join(
        deduplicated_counts, "table_name", "left"
    ).fillna(0)
    return step_counts.selectExpr(
        "table_name",
        "input_rows",
        f"input_rows - complete AS {MISSING_REQUIRED}",
        f"complete - different AS {EXACT_DUPLICATE}",
        f"different - survivors AS {DUPLICATE_KEY}",
        *integrity_reasons,
    )


def _find_duplicate_candidates(
    raw_df: DataFrame, feed: Feed, rejected_df: DataFrame
) -> DataFrame:
    """Prefilter ``raw_df``, retaining all complete rejected rows and their exact duplicates.

    Exact duplicates share an id. If there are too many ids to broadcast, return ``raw_df``
    unfiltered, because the join would shuffle full rows.
    """
    key_expr = typed_value_expr(raw_df, feed, feed.keys[0][0])
    id_lookup = Lookup(
        materialize(
            rejected_df.selectExpr(f"{key_expr} AS _key").distinct(), "rejected-ids"
        ),
        "_key",
    )
    if not id_lookup.is_small:
        return raw_df
    return id_lookup.attach(with_columns(raw_df, _key=key_expr), "left_semi").drop(
        "_key"
    )


def _find_feed_rejections(
    cleaned: CleanFeeds, feed: Feed, since: int | None
) -> DataFrame:
    """Find a feed's rejected rows. ``step`` counts the ``REASONS`` checks a row is known to pass."""
    batch_df = candidates_df = cleaned.raw[feed.name]
    deduplicated_df = cleaned.survivors[feed.name]
    if since is not None:
        batch_df, deduplicated_df = (
            df.filter(F.col(ROW_NO) >= since) for df in (batch_df, deduplicated_df)
        )
        candidates_df = _find_duplicate_candidates(
            candidates_df, feed, batch_df.join(deduplicated_df, ROW_NO, "left_anti")
        )
    first_occurrences = aggregate(
        profile_rows(candidates_df, feed),
        VERSION_COLUMNS,
        row_no=f"min(if(is_complete, {ROW_NO}, NULL))",
    )
    if since is not None:
        first_occurrences = first_occurrences.filter(F.col(ROW_NO) >= since)
    step_cases = {
        f"{DROP_REASON} = {constant(reason)}": str(step)
        for step, reason in enumerate(REASONS)
    }
    step_dfs = [
        with_columns(profile_rows(batch_df, feed), step="if(is_complete, 1, 0)"),
        with_columns(first_occurrences.dropna(subset=ROW_NO), step="2"),
        with_columns(deduplicated_df, step=case_when(step_cases, str(len(REASONS)))),
    ]
    row_steps = union_all(df.select(ROW_NO, "step") for df in step_dfs)
    rejected_df = aggregate(row_steps, [ROW_NO], step="max(step)").filter(
        f"step < {len(REASONS)}"
    )
    return rejected_df.selectExpr(ROW_NO, f"{string_at(REASONS, 'step')} AS reason")


def get_rejection_reasons(
    cleaned: CleanFeeds, since: Mapping[str, int] | None = None
) -> DataFrame:
    """Return ``table_name``, ``row_no`` and ``reason`` for every raw row that cleaning removes.

    ``since`` restricts the result to the given feeds, each from the given ``row_no`` (inclusive).
    Those rows are still checked against all earlier rows.
    """
    start_rows = dict.fromkeys(cleaned.raw) if since is None else since
    if not start_rows:
        return get_rejection_reasons(cleaned).limit(0)

    def find_rejections(name: str) -> DataFrame:
        return _find_feed_rejections(cleaned, FEEDS[name], start_rows[name])

    return union_table_reports(
        map_concurrently(cleaned.spark, find_rejections, start_rows)
    )


def write_quarantine(entry: Entry, cleaned: CleanFeeds) -> DataFrame:
    """Write the rejection list and each feed's rejected raw rows, and return the list."""
    rejections = entry.write_table("rejected_rows", get_rejection_reasons(cleaned))

    def get_rejected_raw_rows(name: str) -> DataFrame:
        feed_rejections = rejections.filter(F.col("table_name") == name)
        return cleaned.raw[name].join(
            feed_rejections.selectExpr(ROW_NO, "reason AS rejection_reason"), ROW_NO
        )

    entry.write_tables(
        {f"rejected_{name}": get_rejected_raw_rows(name) for name in cleaned.raw}
    )
    return rejections
