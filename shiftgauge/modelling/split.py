"""Train/test splits grouped by agent, so a model cannot score well by memorizing individuals."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.errors import DataError, validate_non_negative, validate_integer
from shiftgauge.operators.frames import aggregate, with_columns
from shiftgauge.operators.lookup import Lookup
from shiftgauge.operators.ordered import add_row_number
from shiftgauge.sources.scratch import materialize

TEST_SHARE = 0.25
SEED = 42
MIN_AGENTS = 4
MAX_DRAWS = 100

SPLIT_NAMES = ("train", "test")


@dataclass(frozen=True)
class Split:
    """Train/test assignments in ``agents``, with row, agent and class counts in ``summary``."""

    agents: DataFrame
    summary: dict[str, int]

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``side`` column without incurring a shuffle on each training pass."""
        lookup = Lookup(self.agents.select("agent_id", "side"), "agent_id")
        return (
            lookup.attach(df)
            if lookup.is_small
            else materialize(lookup.attach(df), "sides")
        )


def validate_test_share(test_share: float) -> None:
    """Raise unless ``test_share`` is strictly between 0 and 1, to avoid an empty split."""
    validate_non_negative("test_share", test_share, positive=True)
    if test_share >= 1:
        raise ValueError(f"test_share must be below 1, not {test_share}")


def describe_splits(agents_df: DataFrame) -> DataFrame:
    """Return agent, row, class and overlapping agent counts for each split."""
    is_overlapping = F.count("*").over(Window.partitionBy("agent_id")) > 1
    return aggregate(
        agents_df.withColumn("is_shared", is_overlapping),
        ["side"],
        agents="count(*)",
        rows="sum(row_count)",
        positive_rows="sum(positive_rows)",
        negative_rows="sum(row_count - positive_rows)",
        overlapping_agents="count_if(is_shared)",
    )


def _summarize_split(agents_df: DataFrame) -> dict[str, int]:
    split_stats = describe_splits(agents_df).collect()
    count_columns = ("agents", "rows", "positive_rows", "negative_rows")
    summary = {
        f"{row.side}_{name}": row[name] for row in split_stats for name in count_columns
    }
    return summary | {"overlapping_agents": split_stats[0].overlapping_agents}


def _add_random_rank(agents_df: DataFrame, seed: int, draw: int) -> DataFrame:
    sort_keys = [F.expr(f"xxhash64({seed}L, {draw}, agent_id)"), "agent_id"]
    return add_row_number(agents_df.drop("ticket"), sort_keys, "ticket")


def split_agents(
    df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> Split:
    """Hold out exactly ``test_share`` of the agents, rounded up, with both classes in each split.

    Each draw sorts the agents by a hash of the seed, draw number and agent ID, so the result is
    independent of row order and partitioning. The first valid split is returned.
    """
    validate_test_share(test_share)
    validate_integer("seed", seed)
    count_exprs = {"row_count": "count(*)", "positive_rows": "count_if(actual = 1)"}
    agents_df = _add_random_rank(
        aggregate(df, ["agent_id"], **count_exprs), seed, draw=0
    )
    num_agents, num_with_positives, num_with_negatives = agents_df.selectExpr(
        "count(*)", "count_if(positive_rows > 0)", "count_if(positive_rows < row_count)"
    ).collect()[0]
    if num_agents < MIN_AGENTS:
        raise DataError(
            f"a split needs at least {MIN_AGENTS} agents, but there are {num_agents}"
        )
    test_size = math.ceil(num_agents * Fraction(str(test_share)))
    is_feasible = (
        min(num_with_positives, num_with_negatives) >= len(SPLIT_NAMES)
        and test_size < num_agents
    )
    class_count_keys = [
        f"{split}_{label}_rows"
        for split in SPLIT_NAMES
        for label in ("positive", "negative")
    ]
    for draw in range(MAX_DRAWS if is_feasible else 0):
        ranked_df = _add_random_rank(agents_df, seed, draw) if draw else agents_df
        split_df = with_columns(
            ranked_df, side=f"if(ticket <= {test_size}, 'test', 'train')"
        ).drop("ticket")
        summary = _summarize_split(split_df)
        if all(summary[key] for key in class_count_keys):
            return Split(split_df, summary | {"draws": draw + 1})
    raise DataError("no draw of whole agents has both classes on both sides")
