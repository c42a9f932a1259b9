"""Tests for agent-day features, input validation and incremental refresh."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException

from shiftgauge.errors import DataError
from shiftgauge.features import refresh
from shiftgauge.features.agent_days import agent_days, latest_features, rolling_features
from shiftgauge.features.daily import daily_metrics, join_calls_with_transcripts
from shiftgauge.features.inputs import ROSTER_FEEDS, prepare_agent_days, prepare_roster
from shiftgauge.features.pressure import compute_smoothed_pressure, find_overload_spells
from shiftgauge.features.refresh import FeatureTable
from shiftgauge.features.roster import build_roster
from shiftgauge.operators.frames import with_columns, create_small_df
from shiftgauge.plain_sql import load_statement
from shiftgauge.quality.cleaning import CleanFeeds
from shiftgauge.scoring.queries import component_scores
from shiftgauge.sources import incremental
from shiftgauge.sources.tables import load_feeds
from tests.building import day, feed
from tests.comparing import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def raw(spark):
    """Build raw feeds for three agents.

    Agent 1 has calls on labelled and unlabelled days, agent 2 has no calls, and agent 3 has no
    time-off record.
    """
    labelled_days = [(1, 0), (1, 1), (1, 5), (1, 6), (2, 0), (3, 9)]
    return {
        "agents": feed(spark, "agents", [{}, {}, {}]),
        "timeoff": feed(spark, "timeoff", [{}, {"last_pto_date": "2027-01-01"}]),
        "calls": feed(
            spark, "calls", [{"call_date": str(day(n))} for n in (0, 0, 0, 3, 5, 6, 6)]
        ),
        "transcripts": feed(spark, "transcripts", [{}] * 7),
        "daily_labels": feed(
            spark,
            "daily_labels",
            [{"agent_id": a, "label_date": str(day(n))} for a, n in labelled_days],
        ),
    }


def recompute_features(feeds):
    return rolling_features(prepare_agent_days(feeds)[1])


def test_rolling_means_use_row_windows_and_include_idle_days(raw):
    _, agent_days_df = prepare_agent_days(raw)
    columns = [
        "agent_id",
        "metric_date",
        "rolling_call_count",
        "days_since_pto_at_snapshot",
    ]
    expected = [
        (1, day(0), 3.0, 7),
        (1, day(1), 1.5, 7),
        (1, day(5), 4 / 3, 7),
        (1, day(6), 1.0, 7),
        (2, day(0), 0.0, 0),
    ]
    assert_rows(rolling_features(agent_days_df, 3).select(*columns), expected)
    assert_rows(latest_features(agent_days_df, [3]).select(*columns), expected[-2:])
    for window in (0, 1.5, True):
        with pytest.raises(ValueError, match="window"):
            rolling_features(agent_days_df, window)


def test_agents_with_incomplete_roster_data_are_excluded(raw):
    roster = prepare_roster(raw)
    assert_rows(roster.set_aside(), [(3, True, False, False, 1)])
    with pytest.raises(DataError, match="1 agents"):
        roster.set_aside(strict=True)


def test_build_roster_rejects_duplicate_keys(raw):
    with pytest.raises(DataError) as exc_info:
        build_roster(
            *(table.union(table) for table in map(CleanFeeds(raw).table, ROSTER_FEEDS))
        )
    assert len(exc_info.value.problems) == 3


def test_unpaired_calls_and_label_leakage_are_rejected(raw):
    clean_feeds = CleanFeeds(raw)
    calls = clean_feeds.table("calls")
    transcripts = clean_feeds.table("transcripts")
    for left, right in [
        (calls, transcripts.filter("call_id > 1")),
        (calls.filter("call_id > 1"), transcripts),
        (calls.union(calls), transcripts),
    ]:
        with pytest.raises(PySparkException, match="one to one"):
            daily_metrics(join_calls_with_transcripts(left, right)).filter(
                "agent_id = 1"
            ).collect()
    leaked_label_df = with_columns(
        daily_metrics(clean_feeds.paired_calls), pressure_band="'Low'"
    )
    with pytest.raises(DataError, match="pressure_band"):
        agent_days(prepare_roster(raw), leaked_label_df)


def test_smoothed_pressure_matches_daily_recurrence(spark):
    rng = random.Random(2)
    rows, expected = [], []
    for agent_id, attendance_rate in enumerate([0.9, 0.05]):
        pressure = 0.0
        for offset in (n for n in range(500) if rng.random() < attendance_rate):
            call_count = rng.choice([0, 9, 11, 12, 14, 18, 40])
            pressure = min(
                max(0.55 * pressure + 0.45 * (call_count / 10 - 1), 0.0), 1.0
            )
            rows.append((agent_id, day(offset), call_count, 10))
            expected.append((agent_id, day(offset), pressure))
    schema = (
        "agent_id long, metric_date date, call_count long, baseline_calls_per_day long"
    )
    smoothed_df = compute_smoothed_pressure(create_small_df(spark, rows, schema))
    assert_rows(smoothed_df.select("agent_id", "metric_date", "carried"), expected)


def test_date_gap_ends_overload_spell(spark):
    ratios = {
        0: 1.2,
        1: 1.15 - 1e-12,
        2: 1.3,
        4: 2.0,
        5: 2.0,
        6: 1.1,
        7: 1.5,
        8: 1.5,
        9: 1.5,
    }
    schema = (
        "agent_id long, metric_date date, calls_vs_baseline double, call_count long, "
        "recovery_snapshot_date date"
    )
    features = create_small_df(
        spark, [(1, day(n), r, 2, day(9)) for n, r in ratios.items()], schema
    )
    assert_rows(
        find_overload_spells(features),
        [(1, day(0), day(2), 3, 1.3, 6, False), (1, day(7), day(9), 3, 1.5, 6, True)],
    )


def test_out_of_order_refreshes_match_full_rebuild(spark, messy, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "COMPACTION_ENTRIES", 3)
    feeds = load_feeds(spark, messy)
    roster = prepare_roster(feeds)
    for bucket in range(4):
        calls = feeds["calls"].filter(f"pmod(hash(row_no), 4) = {bucket}")
        transcripts = feeds["transcripts"].filter(f"pmod(hash(-row_no), 4) = {bucket}")
        FeatureTable(spark, tmp_path).refresh(roster, calls, transcripts)
    table = FeatureTable(spark, tmp_path)
    assert sorted(table.features().collect()) == sorted(
        recompute_features(feeds).collect()
    )
    assert table.refresh(roster, feeds["calls"], feeds["transcripts"]).isEmpty()
    assert_matches_sql(
        component_scores(spark, tmp_path), messy, load_statement("component_scores")
    )


def test_refresh_upserts_only_changed_rows_and_recovers_from_interrupt(
    spark, raw, tmp_path, monkeypatch
):
    roster = prepare_roster(raw)
    calls = raw["calls"]
    transcripts = raw["transcripts"]
    FeatureTable(spark, tmp_path).refresh(
        roster, calls, transcripts.filter("call_id != 5")
    )
    late_batch = calls.limit(0), transcripts.filter("call_id = 5")

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(refresh, "differences", raise_interrupt)
        FeatureTable(spark, tmp_path).refresh(roster, *late_batch)

    table = FeatureTable(spark, tmp_path)
    upserts = table.refresh(roster, *late_batch)
    assert_rows(upserts.select("agent_id", "metric_date"), [(1, day(5)), (1, day(6))])
    assert_rows(table.features(), recompute_features(raw))

    feeds_without_agent_2 = raw | {"agents": raw["agents"].filter("agent_id != 2")}
    table.refresh(
        prepare_roster(feeds_without_agent_2), calls.limit(0), transcripts.limit(0)
    )
    assert_rows(table.features(), recompute_features(feeds_without_agent_2))
