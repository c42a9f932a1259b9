"""Call-level analyses by team: negative keywords and handling times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.functions.cells import parse_text
from shiftgauge.functions.dates import week_start
from shiftgauge.functions.sql import constant
from shiftgauge.operators.frames import (
    aggregate,
    with_columns,
    create_small_df,
    explode_variants,
)
from shiftgauge.operators.lookup import Lookup
from shiftgauge.quality.cleaning import TEXT_HASH, CleanFeeds, paired_name
from shiftgauge.quality.imputation import impute_missing_values
from shiftgauge.schema import CALL_PAIR, CALLS, ROW_NO, TRANSCRIPTS

# Keywords that indicate a difficult call. Matched as substrings, so "cancellation" also counts.
NEGATIVE_KEYWORDS = (
    "angry",
    "problem",
    "supervisor",
    "unacceptable",
    "cancel",
    "frustrated",
    "complained",
    "upset",
)

# Bounds the rank error of the quantile sketches at 1/2000 of a team's call count.
_SKETCH_ACCURACY = 2000


def _add_matched_keywords(
    df: DataFrame, text_expr: str, keywords: Sequence[str]
) -> DataFrame:
    """Add a ``keywords`` array of the distinct keywords found in the text, in the order given."""
    if isinstance(keywords, str) or not keywords or not all(keywords):
        raise ValueError("keywords must be a list of at least one non-empty text")
    lower_text = F.col("_lowered")
    matches = [
        F.when(lower_text.contains(word), word).otherwise("")
        for word in dict.fromkeys(word.lower() for word in keywords)
    ]
    return (
        with_columns(df, _lowered=f"lower({text_expr})")
        .withColumn("keywords", F.array_remove(F.array(*matches), ""))
        .drop("_lowered")
    )


def keywords_per_transcript(
    transcripts: DataFrame, keywords: Sequence[str] = NEGATIVE_KEYWORDS
) -> DataFrame:
    """Return the distinct keywords matched in each transcript's full text, and their count."""
    matched_df = _add_matched_keywords(transcripts, "transcript_text", keywords)
    return matched_df.selectExpr(ROW_NO, "keywords", "size(keywords) AS hit_count")


def keywords_per_call(
    raw_calls: DataFrame,
    raw_transcripts: DataFrame,
    keywords: Sequence[str] = NEGATIVE_KEYWORDS,
) -> DataFrame:
    """Return cleaned calls, including orphans, with the ``keywords`` in each cleaned transcript.

    Keywords are matched during the scan, so only the matches and a text hash go through cleaning.
    Transcripts with missing text get the matches of the imputed text.
    """
    text_df = raw_transcripts.select(ROW_NO, *CALL_PAIR, "transcript_text")
    text_expr = parse_text("string(transcript_text)")
    cleaned = CleanFeeds(
        {
            CALLS.name: raw_calls,
            TRANSCRIPTS.name: _add_matched_keywords(text_df, text_expr, keywords),
        },
        ["acw_seconds", "transcript_text", "keywords"],
        keep_orphans=True,
    )
    (fill,) = cleaned.fills[TRANSCRIPTS.name]
    fill_df = create_small_df(cleaned.spark, [(fill.value,)], "text string")
    fill_matches = F.lit(
        _add_matched_keywords(fill_df, "text", keywords).first().keywords
    )
    text_matches = F.col(paired_name(TRANSCRIPTS, "keywords"))
    is_text_missing = F.isnull(paired_name(TRANSCRIPTS, TEXT_HASH))
    matches = (
        F.when(is_text_missing, fill_matches).otherwise(text_matches).alias("keywords")
    )
    calls = impute_missing_values(cleaned.kept_pairs, cleaned.fills[CALLS.name])
    return calls.select("agent_id", "call_date", "acw_seconds", matches)


def weekly_keywords(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute count, share and mean after-call work of matching calls by team, week and keyword.

    ``calls`` must have a ``keywords`` column. Every call is also counted under a null keyword to
    get the weekly totals in the same pass. Calls are pre-aggregated by agent before the team join.
    """
    exploded_df = calls.selectExpr(
        "agent_id",
        "call_date",
        "acw_seconds",
        "explode(keywords || array(NULL)) AS keyword",
    )
    per_agent = aggregate(
        exploded_df,
        ["agent_id", f"{week_start('call_date')} AS week_start", "keyword"],
        calls="count(*)",
        acw="sum(double(acw_seconds))",
    )
    per_team = aggregate(
        per_agent.join(agents.select("agent_id", "team"), "agent_id"),
        ["team", "week_start", "keyword"],
        hit_calls="sum(calls)",
        mean_acw_seconds="sum(acw) / sum(calls)",
    )
    total_calls = F.max("hit_calls").over(Window.partitionBy("team", "week_start"))
    return (
        per_team.withColumn("hit_share", F.col("hit_calls") / total_calls)
        .filter("keyword IS NOT NULL")
        .select(
            "team",
            "week_start",
            "keyword",
            "hit_calls",
            "hit_share",
            "mean_acw_seconds",
        )
    )


def approx_handling_time_quantiles(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of each handling time metric per team.

    Each task builds mergeable sketches, so large teams do not cause skew.
    """
    team_lookup = Lookup(agents.select("agent_id", "team"), "agent_id")
    quantiles_df = aggregate(
        team_lookup.attach(calls.select("agent_id", *CALLS.screened)),
        ["team"],
        call_count="count(*)",
        **{
            name: f"percentile_approx(double({name}), array(0.5D, 0.9D, 0.99D), {_SKETCH_ACCURACY})"
            for name in CALLS.screened
        },
    )
    measure_exprs = [
        {"measure": constant(name), "call_count": "call_count"}
        | {
            label: f"{name}[{index}]"
            for index, label in enumerate(("p50", "p90", "p99"))
        }
        for name in CALLS.screened
    ]
    return explode_variants(quantiles_df, ["team"], measure_exprs)
