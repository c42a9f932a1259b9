"""Tests for cleaning rules on handcrafted rows and for cleaning invariants."""

from __future__ import annotations

import datetime

import pytest

from shiftgauge.errors import DataError
from shiftgauge.operators.frames import create_small_df
from shiftgauge.plans.source import open_source
from shiftgauge.quality import cleaning
from shiftgauge.quality.census import CELL_CLASSES, cell_faults, profile_feeds
from shiftgauge.quality.cleaning import CleanFeeds, clean_folder
from shiftgauge.quality.corrections import CallTable
from shiftgauge.quality.outliers import build_outlier_report
from shiftgauge.quality.rejects import REASONS, get_rejection_reasons, count_removals
from shiftgauge.quality.report import summarize_imputation, remaining_gaps
from shiftgauge.quality.validation import count_contract_violations
from shiftgauge.schema import FEEDS
from shiftgauge.sources import incremental
from shiftgauge.sources.csv_files import write_csv
from shiftgauge.sources.tables import load_feeds
from tests.building import NOON, day, feed, make_feed_rows, write_folder
from tests.comparing import assert_rows, run_reference_sql


@pytest.fixture(scope="module")
def cleaned(spark, messy):
    return clean_folder(spark, messy)


def test_each_cleaning_step_rejects_expected_rows(spark):
    calls = [
        {"call_id": 1, "transcript_id": 1, "call_date": "?"},
        {"call_id": 1, "transcript_id": 1, "duration_seconds": "119.5"},
        {
            "call_id": 1,
            "transcript_id": 1,
            "duration_seconds": "junk",
            "acw_seconds": " 1e2",
        },
        {"call_id": 1, "transcript_id": 2},
        {"call_id": 2, "transcript_id": 2, "duration_seconds": "200.5"},
        {"call_id": 3, "transcript_id": 2},
        {"call_id": 4, "transcript_id": 4, "agent_id": 9, "duration_seconds": "300"},
        {"call_id": 5, "transcript_id": 5, "duration_seconds": "900"},
    ]
    feeds = CleanFeeds(
        {
            "agents": feed(spark, "agents", [{}]),
            "calls": feed(spark, "calls", calls),
            "transcripts": feed(spark, "transcripts", [{}, {}, {"call_id": 5}, {}]),
        }
    )
    assert_rows(
        feeds.table("calls").select("row_no", "duration_seconds"), [(2, 300), (5, 200)]
    )
    assert_rows(
        get_rejection_reasons(feeds),
        [
            ("calls", 1, "missing_required"),
            ("calls", 3, "exact_duplicate"),
            ("calls", 4, "duplicate_key"),
            ("calls", 6, "duplicate_key"),
            ("calls", 7, "orphan_agent"),
            ("calls", 8, "unmatched_pair"),
            ("transcripts", 3, "unmatched_pair"),
            ("transcripts", 4, "unmatched_pair"),
        ],
    )


def test_row_numbers_support_full_long_range(spark):
    row_numbers = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    agents = feed(
        spark, "agents", [{"row_no": row_no, "agent_id": 1} for row_no in row_numbers]
    )
    rejected = get_rejection_reasons(CleanFeeds({"agents": agents}))
    assert_rows(
        rejected, [("agents", row_no, "exact_duplicate") for row_no in row_numbers[1:]]
    )


def test_imputation_handles_ties_and_all_null_columns(spark):
    missing = {"role": None, "baseline_avg_acw": "-"}
    agents = [
        missing
        | {"team": "b", "start_date": "2026-01-01", "baseline_calls_per_day": "2"},
        missing
        | {"team": "B", "start_date": "2026-01-04", "baseline_calls_per_day": "3"},
        missing | {"team": " ", "start_date": "soon", "baseline_calls_per_day": "0"},
    ]
    feeds = CleanFeeds(
        {
            "agents": feed(spark, "agents", agents),
            "timeoff": feed(spark, "timeoff", [{"last_pto_date": None}]),
            "daily_labels": feed(
                spark, "daily_labels", [{"simulated_pressure_event": "maybe"}]
            ),
        }
    )
    assert_rows(
        summarize_imputation(feeds).drop("table_name"),
        [
            ("team", 1, "mode", None, "B"),
            ("role", 3, "fallback", None, "Unknown"),
            ("start_date", 1, "median_date", None, "2026-01-02"),
            ("baseline_calls_per_day", 1, "median", 2.5, None),
            ("baseline_avg_acw", 3, "median", 0.0, None),
            ("simulated_pressure_event", 1, "fallback", None, "false"),
        ],
    )
    assert (
        feeds.table("agents").filter("agent_id = 3").first().baseline_calls_per_day == 2
    )
    assert feeds.table("timeoff").first().last_pto_date is None
    assert_rows(remaining_gaps(feeds), [("timeoff", "last_pto_date", 1)])


def test_extra_columns_are_preserved_regardless_of_name(spark):
    feeds = CleanFeeds(
        {
            "agents": feed(spark, "agents", [{}]),
            "calls": feed(spark, "calls", [{"a.b `c`": " call "}]),
            "transcripts": feed(
                spark, "transcripts", [{"a.b `c`": "N/A", "agent_id": "theirs"}]
            ),
        }
    )
    assert feeds.table("calls").first()["a.b `c`"] == " call "
    transcript = feeds.table("transcripts").first()
    assert (transcript["a.b `c`"], transcript.agent_id) == (None, "theirs")


def test_extra_call_column_does_not_collide_with_metric_column(spark):
    feeds = CleanFeeds(
        {
            "agents": feed(spark, "agents", [{}]),
            "calls": feed(
                spark, "calls", [{"sentiment_score": "theirs", "team": None}]
            ),
            "transcripts": feed(spark, "transcripts", [{}]),
        }
    )
    assert_rows(
        feeds.table("calls").select("sentiment_score", "team"), [("theirs", None)]
    )
    assert feeds.table("transcripts").first().sentiment_score == 0


def test_removal_counts_match_rejected_rows(cleaned, messy):
    expected = (
        run_reference_sql(messy, "rejected_rows")
        .groupby(["table_name", "reason"])
        .size()
    )
    counts = count_removals(cleaned, profile_feeds(cleaned.raw))
    actual = counts.unpivot("table_name", list(REASONS), "reason", "removed").filter(
        "removed != 0"
    )
    assert_rows(actual, [(*key, count) for key, count in expected.items()])


def test_cleaning_is_idempotent(cleaned):
    recleaned = CleanFeeds({name: cleaned.table(name) for name in FEEDS})
    for name in FEEDS:
        assert_rows(recleaned.table(name), cleaned.table(name))


def test_cleaning_reordered_csv_exports_gives_same_result(spark, cleaned, tmp_path):
    for name, df in cleaned.raw.items():
        write_csv(df.repartition(3), f"{tmp_path}/{name}.csv")
    from_csv = clean_folder(spark, str(tmp_path))
    for name in FEEDS:
        assert_rows(from_csv.table(name), cleaned.table(name))


def test_counts_outliers_outside_iqr_bounds(spark):
    values = [(value,) for value in (1.0, 2.0, 3.0, 4.0, 100.0)]
    labels = create_small_df(spark, values, "latent_pressure_score double")
    report = build_outlier_report({"daily_labels": labels}).drop(
        "table_name", "column_name"
    )
    assert_rows(report, [(2.0, 4.0, 2.0, -1.0, 7.0, 1, 20.0)])
    assert (
        build_outlier_report({"daily_labels": labels}, multiplier=48)
        .first()
        .outlier_count
        == 0
    )
    assert_rows(build_outlier_report({"daily_labels": labels.limit(0)}), [])
    with pytest.raises(ValueError, match="positive"):
        build_outlier_report({"daily_labels": labels}, multiplier=0)


def test_strict_validation_reports_all_violations(spark, messy):
    with pytest.raises(DataError) as exc_info:
        count_contract_violations(load_feeds(spark, messy), strict=True)
    has_violations = run_reference_sql(messy, "source_validation_job").violations > 0
    assert len(exc_info.value.problems) == has_violations.sum()


def test_valid_feeds_pass_and_are_cleaned_once(spark, tmp_path, monkeypatch):
    input_dir = write_folder(
        tmp_path, {name: make_feed_rows(name, [{}]) for name in FEEDS}
    )
    assert (
        count_contract_violations(load_feeds(spark, input_dir), strict=True).count()
        == 54
    )
    cleaned_names = []
    original_surviving_rows = cleaning.surviving_rows

    def surviving_rows_spy(raw, feed_spec, columns):
        cleaned_names.append(feed_spec.name)
        return original_surviving_rows(raw, feed_spec, columns)

    monkeypatch.setattr(cleaning, "surviving_rows", surviving_rows_spy)
    assert open_source(spark, input_dir).quality_status == "passed"
    assert sorted(cleaned_names) == sorted(FEEDS)


@pytest.mark.parametrize(
    ("name", "changes", "status"),
    [
        ("transcripts", [{"transcript_text": " "}], "passed_with_warnings"),
        ("calls", [{"agent_id": 2}], "passed_with_warnings"),
        ("timeoff", [{}, {"agent_id": 1}], "passed_with_warnings"),
        ("agents", [{"start_date": "N/A"}], "passed"),
    ],
    ids=["blank text", "unknown agent", "repeated key", "no date to fill with"],
)
def test_single_issue_determines_quality_status(spark, tmp_path, name, changes, status):
    tables = {
        table: make_feed_rows(table, changes if table == name else [{}])
        for table in FEEDS
    }
    assert open_source(spark, write_folder(tmp_path, tables)).quality_status == status


def test_call_with_null_row_number_is_retained(spark):
    raw = {
        name: feed(spark, name, [{}, {"row_no": None}])
        for name in ("calls", "transcripts")
    }
    feeds = CleanFeeds(raw, keep_orphans=True)
    assert [df.count() for df in (*map(feeds.table, raw), feeds.paired_calls)] == [
        2,
        2,
        2,
    ]


def test_empty_feed_violates_contract(spark):
    feeds = {
        name: feed(spark, name, [] if name == "timeoff" else [{}]) for name in FEEDS
    }
    assert_rows(
        count_contract_violations(feeds).filter("violations > 0"),
        [("empty", "timeoff", "rows", 1), ("no_timeoff", "agents", "agent_id", 1)],
    )
    cell_counts = cell_faults({"timeoff": feeds["timeoff"]})
    assert_rows(
        cell_counts.select(*CELL_CLASSES), [(0,) * 5] * len(FEEDS["timeoff"].columns)
    )


def test_merging_corrections_is_order_independent_and_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "COMPACTION_ENTRIES", 3)
    feeds = CleanFeeds({name: feed(spark, name, [{}] * 3) for name in FEEDS})

    def make_corrections(*changes):
        rows = [
            (
                correction_id,
                NOON + datetime.timedelta(hours=hour),
                *change,
                day(0),
                500,
                50,
                5,
                1,
            )
            for correction_id, hour, *change in changes
        ]
        schema = (
            "correction_id long, issued_at timestamp, change_type string, call_id long, "
            "agent_id long, call_date date, duration_seconds long, acw_seconds long, "
            "hold_seconds long, transfer_count long"
        )
        return create_small_df(spark, rows, schema)

    first = make_corrections(
        (1, 1, "delete", 1, None), (4, 2, "delete", 2, None), (5, 1, "upsert", 9, 1)
    )
    second = make_corrections(
        (2, 2, "upsert", 1, 2), (3, 2, "upsert", 2, 2), (6, 9, "upsert", 3, 77)
    )
    CallTable(spark, tmp_path).load(feeds.table("calls"))
    for batch in (first, second, first, second):
        CallTable(spark, tmp_path).merge(batch, feeds.table("agents"))

    table = CallTable(spark, tmp_path)
    assert_rows(
        table.calls().select("call_id", "agent_id", "transcript_id", "origin"),
        [(1, 2, 1, "updated"), (3, 1, 3, "unchanged"), (9, 1, None, "inserted")],
    )
    assert_rows(
        table.rejected().select("call_id", "rejection_reason"), [(3, "unknown_agent")]
    )


@pytest.mark.parametrize("notes", ["bbc", "ccbb"], ids=["one leader", "tied"])
def test_imputes_repeated_text_mode_without_joining_raw_rows(spark, monkeypatch, notes):
    monkeypatch.setattr(
        CleanFeeds, "_read_again", lambda *_: pytest.fail("joined to the raw rows")
    )
    rows = [{"transcript_text": note} for note in [*notes, None]]
    rows += [{"transcript_id": 1, "transcript_text": "a loser"}] * 3
    raw = {
        "calls": feed(spark, "calls", [{}]),
        "transcripts": feed(spark, "transcripts", rows),
    }
    fills = CleanFeeds(raw, keep_orphans=True).fills["transcripts"]
    assert [fill.value for fill in fills if fill.rule.long_text] == ["b"]
