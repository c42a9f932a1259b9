"""Daily workload and sentiment metrics per agent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftgauge.functions.numeric import deterministic_sum, snap_to_zero
from shiftgauge.functions.sql import string_array
from shiftgauge.operators.checks import guard
from shiftgauge.operators.frames import aggregate, with_columns
from shiftgauge.quality.imputation import UNKNOWN_TEXT
from shiftgauge.schema import CALL_PAIR, SENTIMENT_LABELS

CALL_MEASURES = ("duration_seconds", "acw_seconds", "hold_seconds", "transfer_count")
SENTIMENT_MEASURES = ("sentiment_label", "sentiment_score", "negative_keyword_count")

# Cleaned calls have no nulls, so all means can share one count, which reduces the shuffle size.
DAILY_METRICS = {
    "call_count": "count(*)",
    **{f"avg_{name}": f"sum(double({name})) / count(*)" for name in CALL_MEASURES},
    "avg_sentiment_score": snap_to_zero(
        f"{deterministic_sum('sentiment_score')} / count(*)"
    ),
    "negative_call_rate": "count_if(sentiment_label = 'Negative') / count(*)",
    "avg_negative_keyword_count": "sum(double(negative_keyword_count)) / count(*)",
}


def join_calls_with_transcripts(calls: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Join cleaned calls to their transcript sentiment, failing unless the match is one-to-one.

    Grouping the union by the join key performs the join and the cardinality check in one shuffle,
    and detects duplicate keys without row fan-out. The sentiment label is encoded as an integer
    because Spark can only hash-aggregate fixed-width values.
    """
    labels = string_array((*SENTIMENT_LABELS, UNKNOWN_TEXT))
    left = calls.selectExpr(
        *CALL_PAIR, "agent_id", "call_date", *CALL_MEASURES, "true AS is_call"
    )
    right = with_columns(
        transcripts.select(*CALL_PAIR, *SENTIMENT_MEASURES),
        sentiment_label=f"int(array_position({labels}, sentiment_label))",
    )
    unioned = left.unionByName(right, allowMissingColumns=True)
    value_columns = ("agent_id", "call_date", *CALL_MEASURES, *SENTIMENT_MEASURES)
    joined = aggregate(
        unioned,
        CALL_PAIR,
        **{name: f"max({name})" for name in value_columns},
        one_to_one="count(*) = 2 AND count(is_call) = 1",
    )
    validated = guard(
        joined, "one_to_one", "calls and transcripts do not match one to one"
    )
    return with_columns(
        validated.drop("one_to_one"),
        sentiment_label=f"get({labels}, sentiment_label - 1)",
    )


def daily_metrics(paired_calls: DataFrame) -> DataFrame:
    """Aggregate calls to one row per agent-day, omitting days without calls.

    Map-side partial aggregation prevents shuffle skew, even if one agent accounts for a third of
    all calls.
    """
    return aggregate(
        paired_calls, ["agent_id", "call_date AS metric_date"], **DAILY_METRICS
    )
