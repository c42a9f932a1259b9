"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from shiftgauge.analytics.queries import keyword_trends
from shiftgauge.features.inputs import load_features
from shiftgauge.operators import lookup
from shiftgauge.quality import census, cleaning
from shiftgauge.quality.cleaning import CALL_FEEDS, CleanFeeds, clean_folder
from shiftgauge.schema import FEEDS
from shiftgauge.sources.scratch import materialize
from shiftgauge.sources.tables import load_feeds
from tests.building import feed

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def plans_of(spark, messy, monkeypatch, capsys):
    """Return a function that captures plans for a query's ``result`` and materialized tables."""
    tables: dict[str, DataFrame] = {}

    def materialize_spy(df: DataFrame, purpose: str) -> DataFrame:
        tables[purpose] = df
        return materialize(df, purpose)

    def get_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    def capture_plans(query) -> dict[str, str]:
        tables["result"] = query(spark, messy)
        return {name: get_plan(df) for name, df in tables.items()}

    monkeypatch.setattr(cleaning, "materialize", materialize_spy)
    monkeypatch.setattr(census, "materialize", materialize_spy)
    return capture_plans


def shuffle_keys(plan: str) -> list[str]:
    return sorted(
        re.findall(r"hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan))
    )


def shuffled_columns(plan: str) -> str:
    return " ".join(re.findall(r"\) Exchange\nInput .*", plan))


def test_calls_are_shuffled_by_id_only_and_without_text(plans_of):
    plan = plans_of(load_features)["calls"]
    assert shuffle_keys(plan) == ["call_id"] * 3 + ["transcript_id"] * 2
    assert plan.count("row_number(), 1, Partial") == 4
    assert "transcript_text" not in plan
    assert "GreaterThanOrEqual(call_id,1)" in plan
    assert not re.search("Condition : .*RLIKE", plan)


def test_calls_are_aggregated_before_agent_join(plans_of):
    plans = plans_of(load_features)
    daily_keys = ["agent_id, call_date", "agent_id, metric_date"]
    assert shuffle_keys(plans["result"]) == ["agent_id"] * 2 + daily_keys
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python", "".join(plans.values())
    )


def test_keywords_are_extracted_before_any_shuffle(plans_of):
    plan = plans_of(keyword_trends)["calls"]
    assert "keywords" in shuffled_columns(plan)
    assert "transcript_text" not in shuffled_columns(plan)


@pytest.mark.parametrize("copies", [1, 2], ids=["all different", "tied"])
def test_transcript_cleaning_and_imputation_do_not_shuffle_text(
    spark, monkeypatch, copies
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 2**20)
    executed: list[DataFrame] = []
    df_class = type(spark.range(0))
    collect = df_class.collect
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "collect", lambda df: executed.append(df) or collect(df)
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: executed.append(df) or write(df))
    )

    notes = [{"transcript_text": f"note {n // copies}"} for n in range(8)]
    rows = [
        *notes,
        {"transcript_text": None},
        {"transcript_id": 1, "transcript_text": "a loser"},
    ]
    raw = {
        "calls": feed(spark, "calls", [{}] * 9).drop("received_at"),
        "transcripts": feed(spark, "transcripts", rows).drop("sentiment_label"),
    }
    cleaned = CleanFeeds(raw, keep_orphans=True).table("transcripts").collect()
    assert {row.call_id: row.transcript_text for row in cleaned}[9] == "note 0"

    def find_shuffled_strings(plan) -> set[str]:
        children = [plan.children().apply(n) for n in range(plan.children().size())]
        string_columns = re.findall(r"(\w+):string", plan.schema().catalogString())
        child_columns = map(
            find_shuffled_strings,
            children or ([plan.initialPlan()] if "Adaptive" in plan.nodeName() else []),
        )
        return set(string_columns if plan.nodeName() == "Exchange" else ()).union(
            *child_columns
        )

    plans = [df._jdf.queryExecution().executedPlan() for df in executed]
    assert set().union(*map(find_shuffled_strings, plans)) <= {
        "fate",
        "table_name",
        "_groupingexpression",
    }


def test_hot_agent_keys_are_joined_separately_and_cleaned_calls_need_no_shuffle(
    plans_of,
):
    plans = plans_of(lambda *args: clean_folder(*args, CALL_FEEDS).table("calls"))
    assert "_hot_key" in plans["calls"]
    assert "Exchange" not in plans["result"]


def test_profiling_scans_each_feed_once(plans_of):
    plan = plans_of(lambda *args: census.profile_feeds(load_feeds(*args)).row_counts)[
        "census"
    ]
    assert plan.count("ReadSchema") == len(FEEDS)
    assert "transcript_text" not in shuffled_columns(plan)


def test_text_is_not_shuffled_when_many_duplicates_are_dropped(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 20_000)
    duplicates = [
        {"row_no": n - 700, "transcript_id": 1, "call_id": 1} for n in range(2_000)
    ]
    raw = {
        "calls": feed(spark, "calls", [{}]),
        "transcripts": feed(spark, "transcripts", duplicates),
    }
    cleaned = CleanFeeds(raw, keep_orphans=True).table("transcripts")
    cleaned.explain("formatted")
    assert "transcript_text" not in shuffled_columns(capsys.readouterr().out)
    assert [row.row_no for row in cleaned.collect()] == [-700]


def test_profiling_codegen_stays_within_jit_method_size_limit(spark, messy, capsys):
    for name, df in load_feeds(spark, messy).items():
        census.profile_rows(df, FEEDS[name]).drop("row_no").explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert 0 < max(map(int, method_sizes)) <= 8_000, name
