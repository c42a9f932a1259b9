"""Tests for file uploads. All inputs are synthetic, including the intentionally malformed ones."""

from __future__ import annotations

import csv
import hashlib
import io
import os
import random
import shutil

import pytest

from shiftgauge.operators.frames import create_small_df
from shiftgauge.plans.queries import upload_ingest_job
from shiftgauge.quality.cleaning import CleanFeeds
from shiftgauge.quality.rejects import get_rejection_reasons
from shiftgauge.schema import FEEDS, MISSING_MARKERS, TIMEOFF
from shiftgauge.sources.journal import Journal
from shiftgauge.uploads.intake import (
    explode_accepted_cells,
    detect_header_changes,
    publish_upload_validation,
    upload_verdicts,
)
from tests.building import NOON, feed, make_feed_rows, write_folder
from tests.comparing import assert_rows, run_reference_sql

HEADER = ",".join(TIMEOFF.columns)


def uploads(spark, contents, feed_name="timeoff"):
    rows = [
        (upload_id, NOON, None, feed_name, content)
        for upload_id, content in enumerate(contents)
    ]
    schema = "upload_id long, uploaded_at timestamp, site string, feed string, content string"
    return create_small_df(spark, rows, schema)


def test_statuses_and_quarantine(spark, tmp_path):
    expected = {
        None: "empty",
        "\N{ZERO WIDTH NO-BREAK SPACE}\r\n\n": "empty",
        HEADER: "accepted",
        f"\N{ZERO WIDTH NO-BREAK SPACE}\n{HEADER}\r\n\r\n1,2\r\n": "accepted",
        f'{HEADER}\r1,2,3,4,5,"6"\r\r1,2': "accepted",
        f'{HEADER}\n"cut off': "malformed",
        f'{HEADER}\nin"side"': "malformed",
        f'{HEADER}\n"after"wards': "malformed",
        f"{HEADER}\n,,,,,,": "malformed",
        f'{HEADER},"agent_id"': "malformed",
        HEADER.upper(): "missing_columns",
        " ": "missing_columns",
    }
    validation_df = publish_upload_validation(uploads(spark, expected), str(tmp_path))
    statuses = list(enumerate(expected.values()))
    assert_rows(validation_df.select("upload_id", "status"), statuses)
    rejected_df = Journal(spark, tmp_path).latest.table("refused_uploads")
    assert_rows(
        rejected_df.select("upload_id", "rejection_reason"),
        [row for row in statuses if row[1] != "accepted"],
    )
    assert (
        upload_verdicts(uploads(spark, [HEADER], "Timeoff")).first().status
        == "unknown_feed"
    )


def test_schema_hash_ignores_column_order_and_quoting(spark):
    reordered_header = ",".join(f'"{name}"' for name in reversed(TIMEOFF.columns))
    digest = hashlib.sha256("\n".join(sorted(TIMEOFF.columns)).encode()).hexdigest()
    hashes_df = upload_verdicts(uploads(spark, [HEADER, reordered_header])).select(
        "columns_sha256"
    )
    assert_rows(hashes_df, [(digest,)] * 2)


def test_cell_values_round_trip_in_small_and_large_files(spark):
    rng = random.Random(11)
    tokens = ["a", " ", ",", '"', "\n", "\r\n", "\r", "\\", "🙂", "N/A"]
    contents, expected = [], []
    for upload_id, num_records in enumerate([0, 3, 40, 4000]):
        records = [
            [
                "".join(rng.choices(tokens, k=rng.randint(0, 3)))
                for _ in range(rng.randint(1, 6))
            ]
            for _ in range(num_records)
        ]
        records += [['"' * 30_000]] if num_records > 1000 else []
        buffer = io.StringIO()
        csv.writer(buffer).writerows([TIMEOFF.columns, *records])
        contents.append(buffer.getvalue())
        expected += [
            (
                upload_id,
                record_no,
                name,
                "timeoff",
                None if cell in ("", *MISSING_MARKERS) else cell,
            )
            for record_no, record in enumerate(records, start=1)
            for name, cell in zip(TIMEOFF.columns, record + [""] * 6)
        ]
    assert_rows(explode_accepted_cells(uploads(spark, contents)), expected)


def test_header_change_is_reported_only_when_column_set_differs(spark):
    changes_df = detect_header_changes(uploads(spark, ["a,b", "b,a", '"broken', "A,b"]))
    assert_rows(changes_df, [(3, None, "timeoff", 1, ["A"], ["a"])])


def test_uploaded_files_are_loaded_once_and_in_order(spark, tmp_path):
    feeds_dir = write_folder(
        tmp_path / "feeds",
        {name: make_feed_rows(name, [{"row_no": 7}]) for name in FEEDS},
    )
    upload_paths = []

    def write_upload(feed_name: str, records: bytes) -> None:
        path = tmp_path / "sent" / "north" / feed_name / f"{len(upload_paths)}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            ",".join([*FEEDS[feed_name].columns, "site"]).encode() + b"\n" + records
        )
        upload_paths.append(path)
        os.utime(path, (len(upload_paths), len(upload_paths)))

    def run_ingestion():
        result_df = upload_ingest_job(
            spark, feeds_dir, tmp_path / "out", tmp_path / "sent"
        )
        return result_df.drop("upload_id"), Journal(spark, tmp_path / "out").latest

    write_upload(
        "calls",
        b"2,2,2026-03-02,400,100,30,0,2\n1,1,2026-03-03,400,100,30,0,3\n2.5,1\n",
    )
    write_upload(
        "agents", b" 2.0,Bo Example,Billing,Associate,2024-01-01,2,100,400,South\n"
    )
    write_upload("agents", "3,Zoë Example\n".encode("latin-1"))
    unchanged_outcomes = [
        (2, "calls", 9, "duplicate_key"),
        (3, "calls", 10, "missing_required"),
        (1, "agents", 8, "kept"),
    ]
    outcomes_df, first_entry = run_ingestion()
    assert_rows(outcomes_df, [(1, "calls", 8, "unmatched_pair"), *unchanged_outcomes])
    assert_rows(
        first_entry.table("raw_agents").select("agent_id", "site"),
        [(1, "North"), (2, None)],
    )
    assert run_ingestion()[1].folder == first_entry.folder

    write_upload("transcripts", b"2,2,Fine.,Neutral,0,0\n")
    outcomes_df, second_entry = run_ingestion()
    assert_rows(
        outcomes_df,
        [(1, "calls", 8, "kept"), (1, "transcripts", 8, "kept"), *unchanged_outcomes],
    )
    assert_rows(
        second_entry.table("refused_uploads").select("rejection_reason"),
        [("not_utf8",)],
    )
    assert second_entry.table("calls").count() == 2


def test_ingestion_outcomes_match_cleaning_of_combined_feeds(spark, tiny, tmp_path):
    records = upload_ingest_job(spark, tiny, tmp_path / "out").collect()
    cells = run_reference_sql(tiny, "upload_cells")
    assert sorted(row[:3] for row in records) == sorted(
        set(zip(cells.upload_id, cells.record_no, cells.feed))
    )
    for name in FEEDS:
        shutil.copytree(
            Journal(spark, tmp_path / "out").latest.path(f"raw_{name}"),
            tmp_path / f"{name}.parquet",
        )
    reasons = {
        (name, row_no): reason
        for name, row_no, reason in run_reference_sql(
            tmp_path, "rejected_rows"
        ).to_numpy()
    }
    assert all(row.outcome == reasons.get(row[2:4], "kept") for row in records)


@pytest.mark.parametrize("is_huge", [False, True])
def test_validates_only_appended_rows_against_full_history(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    existing = [{}, {"agent_id": 1, "team": "Other"}, {}, {"agent_id": None}]
    appended = [
        existing[1],
        {"agent_id": 3, "team": "New"},
        {"agent_id": None},
        {},
        {"agent_id": 8},
    ]
    clean_feeds = CleanFeeds({"agents": feed(spark, "agents", existing + appended)})
    expected_reasons = {
        5: "exact_duplicate",
        6: "duplicate_key",
        7: "missing_required",
        9: "exact_duplicate",
    }
    reasons_df = get_rejection_reasons(clean_feeds, {"agents": 5})
    assert_rows(
        reasons_df, [("agents", *rejection) for rejection in expected_reasons.items()]
    )
    assert get_rejection_reasons(clean_feeds, {}).isEmpty()
