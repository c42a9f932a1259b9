"""Validation and profiling of the score files of completed runs, keyed by ``run_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.functions.sql import any_of, sum_of, string_array
from shiftgauge.operators.checks import require_columns
from shiftgauge.operators.dedupe import first_per_key
from shiftgauge.operators.frames import aggregate, with_columns, round_doubles
from shiftgauge.operators.quantiles import aggregate_with_quantiles
from shiftgauge.scoring.outputs import REDUCED_COLUMNS, SCORE_VIOLATION_CONDITIONS
from shiftgauge.scoring.rules import RISK_LEVELS, level_count

LEVEL_RANK = f"array_position({string_array(RISK_LEVELS)}, risk_level)"
LEVEL_SHARES = {level: f"{level.lower()}_share" for level in RISK_LEVELS}


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with an agent, a date, five scores within 0..100 and a known level."""
    require_columns(scores, ["run_id", *REDUCED_COLUMNS], "the score file")
    return scores.filter(f"NOT {any_of(SCORE_VIOLATION_CONDITIONS.values())}")


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return each agent's latest valid row, breaking ties by later run, then by higher score."""
    order_by = [F.desc("metric_date"), F.desc("run_id"), F.desc("risk_score")]
    return first_per_key(filter_valid_scores(scores), ["agent_id"], order_by)


def count_file_violations(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Count violations by type in each run's score file and flag whether the file is valid."""
    require_columns(scores, ["run_id", *REDUCED_COLUMNS], "the score file")
    counters = {
        name: f"count_if({condition})"
        for name, condition in SCORE_VIOLATION_CONDITIONS.items()
    }
    per_agent = aggregate(
        scores, ["run_id", "agent_id"], row_count="count(*)", **counters
    )
    per_run = aggregate(
        per_agent,
        ["run_id"],
        **{name: f"sum({name})" for name in ("row_count", *counters)},
        repeated_agents="count_if(agent_id IS NOT NULL AND row_count > 1)",
    )
    counts = (
        runs.select("run_id")
        .join(per_run, "run_id", "left")
        .fillna(0, per_run.columns[1:])
    )
    return with_columns(
        counts, valid=f"row_count > 0 AND {sum_of(counters)} + repeated_agents = 0"
    )


def compute_score_distribution(scores: DataFrame) -> DataFrame:
    """Aggregate valid scores per run, without agent IDs: mean, spread, quartiles, level shares."""
    summary_stats = {
        "row_count": "count(*)",
        "mean_score": "avg(risk_score)",
        "sd_score": "stddev_pop(risk_score)",
        "min_score": "min(risk_score)",
    }
    quartiles = {"p25": 0.25, "median_score": 0.5, "p75": 0.75}
    max_and_shares = {"max_score": "max(risk_score)"} | {
        share: f"{level_count(level)} / count(*)"
        for level, share in LEVEL_SHARES.items()
    }
    profile = aggregate_with_quantiles(
        filter_valid_scores(scores),
        "run_id",
        "risk_score",
        quartiles,
        **summary_stats,
        **max_and_shares,
    )
    return round_doubles(
        profile.select("run_id", *summary_stats, *quartiles, *max_and_shares), 6
    )


def transitions(scores: DataFrame) -> DataFrame:
    """Count level transitions between each agent's consecutive runs, ignoring runs they skipped.

    Rows are first deduplicated by run and agent, so each window partition has at most one row
    per run.
    """
    order_by = [F.desc("risk_score"), F.expr(LEVEL_RANK).desc()]
    deduped = first_per_key(
        filter_valid_scores(scores), ["run_id", "agent_id"], order_by
    )
    window = Window.partitionBy("agent_id").orderBy("run_id")
    lagged = deduped.withColumn(
        "before", F.lag(F.struct("risk_level", "risk_score")).over(window)
    )
    return aggregate(
        lagged.filter("before IS NOT NULL"),
        ["run_id", "before.risk_level AS from_level", "risk_level AS to_level"],
        agent_count="count(*)",
        mean_score_before="avg(before.risk_score)",
        mean_score_after="avg(risk_score)",
    )
