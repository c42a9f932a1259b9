"""Lineage job: trace each score to its raw source rows and report their data quality issues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.features.agent_days import DEFAULT_WINDOW, latest_features
from shiftgauge.features.daily import CALL_MEASURES, SENTIMENT_MEASURES
from shiftgauge.features.inputs import PreparedInputs, prepare_inputs
from shiftgauge.features.roster import BASELINE_COLUMNS, TIMEOFF_COLUMNS
from shiftgauge.functions.sql import constant, all_not_null, names_where
from shiftgauge.operators.frames import aggregate, explode_variants
from shiftgauge.operators.lookup import Lookup
from shiftgauge.quality.cleaning import paired_name
from shiftgauge.quality.reading import read_values
from shiftgauge.schema import CALLS, ROW_NO, TRANSCRIPTS
from shiftgauge.scoring.rules import DEFAULT_WEIGHTS, Weights
from shiftgauge.scoring.scores import add_components, add_risk_score
from shiftgauge.sources.journal import Entry, Journal
from shiftgauge.sources.scratch import materialize, releases_scratch
from shiftgauge.sources.tables import load_feeds

LINEAGE_TABLE = "score_lineage"
TRACE_TABLE = "score_trace"


def _get_scoring_windows(inputs: PreparedInputs, window: int) -> DataFrame:
    """Return each scored agent's window ``days`` and its agent and time-off source row numbers."""

    def get_row_lineage(name: str, columns: Sequence[str]) -> DataFrame:
        imputed_columns = names_where(
            {column: f"{column} IS NULL" for column in columns}
        )
        return inputs.roster_feeds.kept(name).selectExpr(
            "agent_id", f"{ROW_NO} AS {name}_row", f"{imputed_columns} AS {name}_filled"
        )

    latest_dates = f"slice(sort_array(collect_set(label_date), false), 1, {window})"
    return (
        aggregate(inputs.roster.labels, ["agent_id"], days=latest_dates)
        .join(inputs.roster.usable, "agent_id", "left_semi")
        .join(get_row_lineage("agents", BASELINE_COLUMNS), "agent_id")
        .join(get_row_lineage("timeoff", TIMEOFF_COLUMNS), "agent_id")
    )


def _filter_calls_in_window(window_lookup: Lookup, calls_df: DataFrame) -> DataFrame:
    return window_lookup.attach(calls_df).filter("array_contains(days, call_date)")


def _find_dropped_calls(inputs: PreparedInputs, window_lookup: Lookup) -> DataFrame:
    """Count the raw call IDs in each agent's window that match no cleaned call of any agent."""
    raw_df = inputs.call_feeds.raw[CALLS.name].select(
        "call_id", "agent_id", "call_date"
    )
    in_window_df = (
        _filter_calls_in_window(window_lookup, read_values(raw_df, CALLS))
        .select("agent_id", "call_id")
        .dropna()
    )
    agent_lookup = Lookup(inputs.roster.context.select("agent_id"), "agent_id")
    cleaned_df = agent_lookup.attach(inputs.call_feeds.kept_pairs, "left_semi").select(
        "call_id"
    )
    dropped_df = in_window_df.distinct().join(cleaned_df, "call_id", "left_anti")
    return aggregate(dropped_df, ["agent_id"], calls_lost="count(*)")


def _build_trace(df: DataFrame, row_no_columns: dict[str, str]) -> DataFrame:
    sources = [
        {"table_name": constant(name), ROW_NO: column}
        for name, column in row_no_columns.items()
    ]
    return explode_variants(df, ["agent_id"], sources)


@releases_scratch
def run_lineage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    window: int = DEFAULT_WINDOW,
    weights: Weights = DEFAULT_WEIGHTS,
) -> Entry:
    """Score the raw feeds and publish row-level lineage and data quality metrics for each score.

    The trace lists the table and row number of each agent's roster row, time-off record, and calls
    and transcripts in the scoring window. Neither table contains agent names or transcript text.
    """
    inputs = prepare_inputs(load_feeds(spark, input_dir))
    scores_df = add_risk_score(
        add_components(latest_features(inputs.days, [window])), weights
    )
    windows_df = materialize(_get_scoring_windows(inputs, window), "windows")
    window_lookup = Lookup(windows_df.select("agent_id", "days"), "agent_id")
    calls_df = _filter_calls_in_window(window_lookup, inputs.call_feeds.kept_pairs)
    is_imputed = f"NOT {all_not_null(CALL_MEASURES + SENTIMENT_MEASURES)}"
    call_counts_df = aggregate(
        calls_df,
        ["agent_id"],
        calls_used="count(*)",
        calls_filled=f"count_if({is_imputed})",
    )
    lineage_df = (
        scores_df.join(windows_df, "agent_id")
        .join(call_counts_df, "agent_id", "left")
        .join(_find_dropped_calls(inputs, window_lookup), "agent_id", "left")
        .selectExpr(
            "agent_id",
            "metric_date",
            "risk_score",
            "array_min(days) AS window_start",
            "datediff(recovery_snapshot_date, metric_date) AS days_behind",
            *(
                f"coalesce(calls_{kind}, 0) AS calls_{kind}"
                for kind in ("used", "filled", "lost")
            ),
            "sort_array(agents_filled || timeoff_filled) AS filled_context",
        )
    )
    trace_df = _build_trace(
        windows_df, {"agents": "agents_row", "timeoff": "timeoff_row"}
    ).union(
        _build_trace(
            calls_df,
            {feed.name: paired_name(feed, ROW_NO) for feed in (CALLS, TRANSCRIPTS)},
        )
    )
    with Journal(spark, output_dir).publish() as entry:
        entry.write_tables({LINEAGE_TABLE: lineage_df, TRACE_TABLE: trace_df})
    return entry
