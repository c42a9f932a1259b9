"""Pairwise model comparisons, agreement with the risk score, and bootstrap confidence intervals.

All functions expect predictions already filtered by ``usable``.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.errors import validate_integer
from shiftgauge.evaluation.metrics import DECIMAL_PLACES
from shiftgauge.evaluation.predictions import SQUARED_ERROR
from shiftgauge.functions.numeric import pearson
from shiftgauge.functions.sql import case_when, double
from shiftgauge.operators.dedupe import first_per_key
from shiftgauge.operators.frames import aggregate, with_columns, round_doubles
from shiftgauge.scoring.rules import LEVEL_THRESHOLDS

MODEL_FLAG = "probability >= 0.5D"
SCORE_FLAG = f"risk_score >= {LEVEL_THRESHOLDS[0]}"

# CDF of the Poisson(1) distribution, truncated where it is effectively 1 in double precision.
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(17))
)


def compare_with_scores(predictions: DataFrame, scores: DataFrame) -> DataFrame:
    """Compare each model's latest probability per agent with that agent's risk score.

    ``scores`` must have one row per agent. Agreement between the two methods is not evidence that
    either measures real strain.
    """
    latest_predictions = first_per_key(
        predictions.select("model", "agent_id", "metric_date", "probability"),
        ["model", "agent_id"],
        [F.desc("metric_date"), F.desc("probability")],
    )
    normalized_scores = scores.selectExpr(
        "agent_id", "risk_score", "risk_score / 100 AS score"
    )
    comparison = aggregate(
        latest_predictions.join(normalized_scores, "agent_id"),
        ["model"],
        agent_count="count(*)",
        mean_probability="avg(probability)",
        mean_score="avg(score)",
        mean_absolute_gap="avg(abs(probability - score))",
        pearson_r=pearson("probability", "score"),
        flag_agreement=f"avg(int(({MODEL_FLAG}) = ({SCORE_FLAG})))",
    )
    return round_doubles(comparison, DECIMAL_PLACES)


def compare_model_pairs(predictions: DataFrame) -> DataFrame:
    """Compare each pair of models on their shared agent-days with matching actual labels.

    Agent-days are first aggregated by which models made a prediction and which were correct.
    Pairs are built from this small aggregate, which avoids a self-join on the predictions.
    """
    order_by = [F.desc("probability"), F.desc("predicted"), F.desc("actual")]
    deduped = first_per_key(
        predictions.drop("team"), ["model", "agent_id", "metric_date"], order_by
    )
    deduped = with_columns(deduped, is_right="predicted = actual")
    day_window = Window.partitionBy("agent_id", "metric_date", "actual")
    model_outcomes = F.sort_array(
        F.collect_list(F.struct("model", "is_right")).over(day_window)
    )
    totals = aggregate(
        deduped.withColumn("line_up", model_outcomes),
        ["line_up", "model", "is_right"],
        days="count(*)",
        squared_error=f"sum({SQUARED_ERROR})",
    )
    pairs = totals.selectExpr("*", "explode(line_up) AS rival").filter(
        "rival.model != model"
    )
    pairs = with_columns(
        pairs, is_a="model < rival.model", wins="is_right AND NOT rival.is_right"
    )
    shared_count = "sum(if(is_a, days, 0))"
    return aggregate(
        pairs,
        [
            "least(model, rival.model) AS model_a",
            "greatest(model, rival.model) AS model_b",
        ],
        shared_rows=shared_count,
        only_a_right="sum(if(wins AND is_a, days, 0))",
        only_b_right="sum(if(wins AND NOT is_a, days, 0))",
        brier_a=f"sum(if(is_a, squared_error, 0D)) / {shared_count}",
        brier_b=f"sum(if(is_a, 0D, squared_error)) / {shared_count}",
    )


def bootstrap_accuracy(
    predictions: DataFrame, resamples: int = 200, seed: int = 42
) -> DataFrame:
    """Compute each model's accuracy and 95% confidence interval by resampling agents.

    Uses a Poisson bootstrap: each agent's weight is a Poisson count derived from a hash of the
    seed, resample index and agent ID. Sampling needs no coordination between tasks and is
    deterministic across retries. Resample 0 includes every agent once and gives the point
    estimate. Empty resamples fall back to that estimate.
    """
    validate_integer("resamples", resamples, minimum=1)
    validate_integer("seed", seed)
    agent_totals = aggregate(
        predictions,
        ["model", "agent_id"],
        days="count(*)",
        hits="count_if(predicted = actual)",
    )
    draws = agent_totals.selectExpr(
        "*", f"explode(sequence(0, {resamples})) AS resample"
    )
    hash_bits = f"shiftrightunsigned(xxhash64({seed}L, resample, agent_id), 11)"
    draws = with_columns(draws, uniform=f"{hash_bits} / {double(2**53)}")
    cases = {
        f"uniform < {double(cdf)}": str(count) for count, cdf in enumerate(_POISSON_CDF)
    }
    draws = with_columns(
        draws, copies=case_when({"resample = 0": "1"} | cases, str(len(cases)))
    )
    resample_metrics = aggregate(
        draws,
        ["model", "resample"],
        agents="sum(copies)",
        days="sum(copies * days)",
        accuracy="nvl(try_divide(sum(copies * hits), sum(copies * days)), sum(hits) / sum(days))",
    )
    return aggregate(
        resample_metrics,
        ["model"],
        agent_count="min_by(agents, resample)",
        row_count="min_by(days, resample)",
        accuracy="min_by(accuracy, resample)",
        lower_bound="percentile(accuracy, 0.025D) FILTER (WHERE resample > 0)",
        upper_bound="percentile(accuracy, 0.975D) FILTER (WHERE resample > 0)",
    )
