"""Preprocessing job: build cleaned tables, evidence tables and a quality report from raw feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from shiftgauge.errors import validate_non_negative, raise_if_any
from shiftgauge.operators.frames import materialize_report
from shiftgauge.quality.cleaning import CleanFeeds
from shiftgauge.quality.outliers import IQR_MULTIPLIER
from shiftgauge.quality.rejects import write_quarantine
from shiftgauge.quality.report import (
    QUALITY_REPORT,
    clean_and_profile,
    gather_evidence,
    build_quality_report,
    quality_totals,
)
from shiftgauge.schema import FEEDS
from shiftgauge.session import run_concurrently
from shiftgauge.sources.journal import Entry, Journal
from shiftgauge.sources.scratch import releases_scratch
from shiftgauge.sources.tables import Feeds, load_feeds

QUALITY_TOTALS = "quality_totals"


def write_cleaned(
    entry: Entry,
    raw_feeds: Feeds,
    input_dir: str,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> CleanFeeds:
    """Clean the five feeds and write them, their evidence and the quality report to ``entry``."""
    clean_feeds, profile = clean_and_profile(raw_feeds)
    empty_feeds = [name for name, count in clean_feeds.row_counts.items() if not count]
    raise_if_any(f"cleaning leaves no rows in {name}" for name in empty_feeds)

    def write_feed(name: str) -> None:
        entry.write_table(name, clean_feeds.table(name))

    def write_reports() -> None:
        evidence = gather_evidence(clean_feeds, profile, iqr_multiplier)
        totals_df = materialize_report(quality_totals(evidence))
        reports = evidence | {QUALITY_TOTALS: totals_df}
        entry.write_tables({name: df.coalesce(1) for name, df in reports.items()})
        document = build_quality_report(raw_feeds, evidence, totals_df, iqr_multiplier)
        entry.write_document(QUALITY_REPORT, document | {"input_dir": input_dir})

    run_concurrently(
        entry.spark, write_reports, *(partial(write_feed, name) for name in FEEDS)
    )
    return clean_feeds


@releases_scratch
def run_preprocess(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    iqr_multiplier: float = IQR_MULTIPLIER,
    *,
    quarantine: bool = False,
) -> Entry:
    """Clean the five feeds and publish them with evidence tables covering every correction.

    Rejected rows are always counted by reason; ``quarantine`` also writes the rows themselves.
    """
    validate_non_negative("iqr_multiplier", iqr_multiplier, positive=True)
    raw_feeds = load_feeds(spark, input_dir)
    with Journal(spark, output_dir).publish() as entry:
        clean_feeds = write_cleaned(entry, raw_feeds, str(input_dir), iqr_multiplier)
        if quarantine:
            write_quarantine(entry, clean_feeds)
    return entry
