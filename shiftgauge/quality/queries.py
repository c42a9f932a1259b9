"""Predefined data quality queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.quality import audits, outliers, profiling, relationships, validation
from shiftgauge.quality.census import cell_faults
from shiftgauge.quality.cleaning import CALL_FEEDS, clean_folder
from shiftgauge.quality.corrections import CallTable
from shiftgauge.quality.rejects import write_quarantine
from shiftgauge.quality.report import (
    clean_and_profile,
    summarize_feeds,
    gather_evidence,
    summarize_imputation,
)
from shiftgauge.schema import (
    CALLS,
    DAILY_LABELS,
    FEEDS,
    RECEIVED_AT,
    TIMEOFF,
    TRANSCRIPTS,
)
from shiftgauge.sources.journal import Journal
from shiftgauge.sources.scratch import scratch_path
from shiftgauge.sources.tables import load_feeds, read_table


def clean_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent roster, typed, deduplicated and with missing values imputed.

    Keeps the earliest row per valid id. These ids are the reference for foreign key checks, and
    agent workload is measured against this table's baselines. Extra columns such as ``site`` are
    retained but never imputed.
    """
    return clean_folder(spark, data_dir, ["agents"]).table("agents")


def clean_timeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned time-off records, at most one per known agent.

    Deduplicates by record id and then by agent, keeping the earliest row. Missing amounts and last
    PTO dates are imputed with the median. These values feed the recovery component of the score.
    """
    return clean_folder(spark, data_dir, ["agents", "timeoff"], TIMEOFF.columns).table(
        "timeoff"
    )


def clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned calls, each with a known agent and a matching transcript.

    Deduplicates by call id and then by transcript id, keeping the earliest row, so redeliveries do
    not inflate workload. Invalid measures are imputed with the median; valid outliers are retained.
    """
    return clean_folder(spark, data_dir, CALL_FEEDS, CALLS.columns).table("calls")


def clean_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned transcripts, each matched to exactly one cleaned call.

    Text is trimmed but never truncated. Missing text and labels are imputed with the mode and
    missing numbers with the median, so every call has a sentiment.
    """
    return clean_folder(spark, data_dir, CALL_FEEDS, TRANSCRIPTS.columns).table(
        "transcripts"
    )


def clean_daily_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known agents' labels, deduplicated by agent and day. The target is never imputed.

    Rows without a valid 0 or 1 target are dropped, since imputed labels would corrupt training. The
    remaining rows also determine which agent-days get features.
    """
    cleaned = clean_folder(
        spark, data_dir, ["agents", "daily_labels"], DAILY_LABELS.columns
    )
    return cleaned.table("daily_labels")


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that cleaning removes and return their rejection reasons.

    Every raw row is accounted for in either a cleaned table or the quarantine. Quarantined rows
    retain their raw values so the data producer can correct them.
    """
    cleaned = clean_folder(spark, data_dir, columns=())
    with Journal(
        spark, output_dir or scratch_path(spark, "quarantine")
    ).publish() as entry:
        return write_quarantine(entry, cleaned)


def cell_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank, unparseable, out-of-range and valid cells per declared column.

    Covers all raw rows and assigns each cell to exactly one category, showing which source columns
    have errors and of what kind.
    """
    return cell_faults(load_feeds(spark, data_dir))


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the imputed cell count, strategy and fill value for each imputed column.

    Imputed values are estimates, so check how much of a column is imputed before relying on a
    score. Counts include rows later dropped for an unknown agent or an unmatched id pair.
    """
    return summarize_imputation(clean_folder(spark, data_dir, keep_orphans=True))


def relationship_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows removed by referential integrity checks and relationships still incomplete.

    Five rows count records dropped for an unknown agent or an unmatched id pair. Two more count
    issues that cleaning cannot fix: unlabelled agent-days and agents without a time-off record.
    High counts suggest the feeds were exported at different times.
    """
    return relationships.check_relationships(clean_folder(spark, data_dir, columns=()))


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact IQR bounds and outlier counts for twelve numeric columns of the cleaned tables.

    The bounds are Q1 - 1.5 * IQR and Q3 + 1.5 * IQR. Outliers are counted but never removed,
    because an unusually long call is often a meaningful signal.
    """
    screened_columns = [name for feed in FEEDS.values() for name in feed.screened]
    cleaned = clean_folder(spark, data_dir, columns=screened_columns)
    return outliers.build_outlier_report(cleaned.tables_without_text())


def quality_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's removed rows by reason and missing cells before and after cleaning.

    Flattens the quality report to one row per feed, showing which corrections each feed
    required.
    """
    return summarize_feeds(
        gather_evidence(*clean_and_profile(load_feeds(spark, data_dir)))
    )


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in the raw feeds using approximate quartiles.

    No rows are shuffled, so this suits initial profiling of a large batch. Only the quartiles are
    approximate; values outside the resulting bounds are counted exactly.
    """
    return outliers.screen_raw_outliers(load_feeds(spark, data_dir))


def outlier_calls_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the quality report's call outliers by agent.

    IQR bounds are computed across all calls. Outliers concentrated on one agent suggest a
    specialized queue or a faulty clock rather than random variation.
    """
    cleaned = clean_folder(spark, data_dir, CALL_FEEDS, CALLS.screened)
    return outliers.count_outliers_per_agent(cleaned.table("calls"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct agents and calls per day and overall, to check coverage and duplicates.

    Far fewer calls than rows indicates redelivery, and a drop in agents indicates a missing site.
    Estimates are exact up to about 32,000 values and within a few percent above that.
    """
    return profiling.estimate_distinct_counts(
        load_feeds(spark, data_dir, ["calls"])["calls"]
    )


def source_validation_job(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count data contract violations in the five raw feeds; with ``strict``, raise on any.

    Checks for empty tables, invalid cells, duplicate keys, unknown agents, missing time-off
    records, unmatched pairs and missing agent-day labels. All checks are reported together,
    including zero counts, so the data producer can fix everything at once.
    """
    return validation.count_contract_violations(
        load_feeds(spark, data_dir), strict=strict
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key values that violate a uniqueness constraint.

    A single version indicates a harmless redelivery of the same row. Multiple versions indicate
    conflicting source records, of which deduplication must choose one.
    """
    return validation.find_duplicate_keys(load_feeds(spark, data_dir))


def unmatched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id pairs found only in calls or only in transcripts, with partial match flags.

    If either id appears in the other feed, the pair probably contains a typo. If neither does,
    the matching record is missing or late.
    """
    return validation.find_unmatched_id_pairs(
        load_feeds(spark, data_dir, ["calls", "transcripts"])
    )


def target_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per day that the training target is unique, complete, binary and has both classes.

    A day is ready for training when each known agent has exactly one row, labelled 0 or 1, and both
    values occur. Runs on raw data because cleaning would hide violations by dropping rows.
    """
    return validation.check_target_readiness(
        load_feeds(spark, data_dir, ["agents", "daily_labels"])
    )


def missing_agent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlabelled agent-days with the number of calls each excludes from the features.

    An agent-day is reported when only other agents have labels for that date. Features are built
    only for labelled days, so these calls never contribute to a score.
    """
    cleaned = clean_folder(spark, data_dir, [*CALL_FEEDS, "daily_labels"], columns=())
    return relationships.count_unlabelled_calls(
        *map(cleaned.table, ("agents", "daily_labels", "calls"))
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of calls and their transcripts per call date.

    A call is complete once both records have arrived. The 99th percentile lag indicates how long
    to wait before scoring that day.
    """
    cleaned = clean_folder(spark, data_dir, CALL_FEEDS, [RECEIVED_AT])
    return relationships.compute_arrival_lags(cleaned.paired_calls)


def tone_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the tone derived from each sentiment score against the source label.

    Returns all nine combinations. Off-diagonal counts show that the source assigns labels using
    different score thresholds, which skews the share of negative calls.
    """
    return audits.crosstab_tone_by_label(
        load_feeds(spark, data_dir, ["transcripts"])["transcripts"]
    )


def pressure_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label rows whose stored band or target is inconsistent with their pressure score.

    The band should be Elevated from 0.40 and High from 0.65, with a target of 1 only for High.
    Mismatched rows add label noise to the training data.
    """
    raw_feeds = load_feeds(spark, data_dir, ["daily_labels"])
    return audits.find_pressure_mismatches(raw_feeds["daily_labels"])


def merge_call_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the cleaned calls, merge late-arriving corrections and return the result.

    The latest valid correction per call is applied as an update, insert or delete, and ``origin``
    records each row's provenance. Invalid corrections are quarantined. The merge is
    idempotent.
    """
    cleaned = clean_folder(spark, data_dir, CALL_FEEDS, CALLS.columns)
    table = CallTable(spark, output_dir or scratch_path(spark, "call-table"))
    table.load(cleaned.table("calls"))
    table.merge(
        read_table(spark, data_dir, "call_corrections"), cleaned.table("agents")
    )
    return table.calls()
