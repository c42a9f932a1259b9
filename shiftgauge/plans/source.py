"""Load scoring and training input from a directory of raw feeds or preprocessed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.features.inputs import prepare_inputs, build_agent_days_from_cleaned
from shiftgauge.features.roster import Roster
from shiftgauge.quality.report import QUALITY_REPORT, quality_status
from shiftgauge.sources.journal import Journal
from shiftgauge.sources.tables import load_feeds


@dataclass(frozen=True)
class Source:
    """A roster, its agent-day rows and the data quality status of the source feeds."""

    roster: Roster
    days: DataFrame
    quality_status: str


def open_source(spark: SparkSession, input_dir: str) -> Source:
    """Clean raw feeds, or validate and reuse tables that are already preprocessed."""
    feeds = load_feeds(spark, input_dir)
    journal = Journal(spark, input_dir)
    if not journal.holds(QUALITY_REPORT):
        roster, agent_days, *cleaning_results = prepare_inputs(feeds)
        return Source(roster, agent_days, quality_status(*cleaning_results))
    return Source(
        *build_agent_days_from_cleaned(feeds),
        journal.latest.document(QUALITY_REPORT)["status"],
    )
