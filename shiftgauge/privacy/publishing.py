"""Small-group suppression and pseudonymisation for sharing scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.errors import validate_integer
from shiftgauge.monitoring.score_files import filter_valid_scores
from shiftgauge.operators.frames import aggregate, with_columns, create_small_df
from shiftgauge.scoring.outputs import REDUCED_COLUMNS
from shiftgauge.scoring.rules import UNDER_REVIEW
from shiftgauge.sources.journal import Journal

MIN_GROUP_SIZE = 3


def summarize_with_suppression(
    scores: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Aggregate scores by team and role. Pool small groups; suppress the pool if still too small."""
    validate_integer("min_group_size", min_group_size, minimum=1)
    group_totals = aggregate(
        scores,
        ["team", "role"],
        agents="count(*)",
        points="sum(risk_score)",
        reviews=f"count_if({UNDER_REVIEW})",
    )
    summary = aggregate(
        with_columns(group_totals, pooled=f"agents < {min_group_size}"),
        ["if(pooled, '', team) AS team", "if(pooled, '', role) AS role", "pooled"],
        agent_count="sum(agents)",
        mean_risk_score="sum(points) / sum(agents)",
        review_rate="sum(reviews) / sum(agents)",
    )
    return summary.filter(f"agent_count >= {min_group_size}")


def export_pseudonymised(
    scores: DataFrame, secret: str, scope: str, export_dir: str, mapping_dir: str
) -> DataFrame:
    """Publish valid scores under pseudonyms and write the ID mapping to a separate directory.

    Each agent has one pseudonym per scope, so exports for different purposes cannot be linked. The
    secret is not written to either output. It is passed to tasks through a scalar subquery rather
    than a literal, which keeps it out of query plans and event logs.
    """
    if not secret or not scope:
        raise ValueError("secret and scope must not be empty")
    outer_dir, inner_dir = sorted(
        f"{str(path).rstrip('/')}/" for path in (export_dir, mapping_dir)
    )
    if inner_dir.startswith(outer_dir):
        raise ValueError("the mapping must be kept apart from the export")
    secret_col = create_small_df(
        scores.sparkSession, [(secret,)], "secret string"
    ).scalar()
    hash_input = F.concat_ws(":", secret_col, F.lit(scope), F.expr("string(agent_id)"))
    pseudonym = F.sha2(hash_input, 256).alias("pseudonym")
    valid_scores = filter_valid_scores(scores)
    mapping = valid_scores.select("agent_id").distinct().select(pseudonym, "agent_id")
    export = valid_scores.select(pseudonym, "run_id", *REDUCED_COLUMNS).drop("agent_id")
    Journal(scores.sparkSession, mapping_dir).replace({"pseudonyms": mapping})
    return Journal(scores.sparkSession, export_dir).replace({"scores": export})[
        "scores"
    ]
