"""Tests for small-group suppression, pseudonymisation, erasure and retention."""

from __future__ import annotations

import datetime
import os
import subprocess
import sys
from pathlib import Path

import pytest

from shiftgauge.cli import main
from shiftgauge.operators.frames import with_columns, create_small_df
from shiftgauge.privacy.publishing import (
    export_pseudonymised,
    summarize_with_suppression,
)
from shiftgauge.privacy.requests import (
    PERSONAL_TABLES,
    erase_agents,
    expire_texts,
    export_records,
)
from shiftgauge.sources.journal import Journal
from shiftgauge.sources.tables import read_table, read_tables
from tests.building import NOON, feed
from tests.comparing import assert_rows


@pytest.fixture(scope="module")
def requests(spark):
    """Build requests that erase agent 1 (hold released at the same timestamp) and hold agent 2."""
    actions = [
        (1, "erase"),
        (1, "hold"),
        (1, "release"),
        (2, "erase"),
        (2, "hold"),
        (3, "Erase"),
    ]
    rows = [
        (index, *action, NOON)
        for index, action in enumerate([*actions, (None, "erase")])
    ]
    schema = (
        "request_id long, agent_id long, request_type string, requested_at timestamp"
    )
    return create_small_df(spark, rows, schema)


def test_small_groups_are_pooled_or_suppressed(spark):
    agents = create_small_df(spark, [(team,) for team in "aaaabbc"], "team string")
    scores = with_columns(agents, role="'r'", risk_score="40D", risk_level="'Moderate'")
    large_group = ("a", "r", False, 4, 40.0, 1.0)
    assert_rows(
        summarize_with_suppression(scores), [large_group, ("", "", True, 3, 40.0, 1.0)]
    )
    assert_rows(summarize_with_suppression(scores, min_group_size=4), [large_group])


def test_pseudonyms_are_scoped_and_secret_is_not_persisted(spark, tiny, tmp_path):
    # Dummy secret for testing only.
    secret = "not-a-real-secret"
    scores = read_table(spark, tiny, "past_scores")
    audit_df, research_df = (
        export_pseudonymised(
            scores, secret, scope, tmp_path / scope, tmp_path / f"{scope}-keys"
        )
        for scope in ("audit", "research")
    )
    assert not {"agent_id", "name", "team"} & set(audit_df.columns)
    assert audit_df.join(research_df, "pseudonym").isEmpty()
    mapping = Journal(spark, tmp_path / "audit-keys").latest.table("pseudonyms")
    assert audit_df.join(mapping, "pseudonym").count() == audit_df.count()
    file_contents = [
        path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    ]
    assert not any(secret.encode() in content for content in file_contents)
    with pytest.raises(ValueError, match="apart"):
        export_pseudonymised(scores, secret, "audit", tmp_path, tmp_path / "inside")


def test_secret_is_required_and_not_leaked_to_plans_or_event_log(
    spark, tiny, tmp_path, capsys
):
    command = ["query", "--name", "pseudonymised_scores", "--input", tiny]
    assert main(command) == 1
    assert "needs --set secret" in capsys.readouterr().err

    # Dummy secret for testing only.
    secret = "not-a-real-secret"
    log_conf = {
        "enabled": "true",
        "dir": tmp_path,
        "compress": "false",
        "rolling.enabled": "false",
    }
    conf_args = " ".join(
        f"--conf spark.eventLog.{key}={value}" for key, value in log_conf.items()
    )
    subprocess.run(
        [
            sys.executable,
            "-m",
            "shiftgauge",
            *command,
            "--set",
            f"secret={secret}",
            "scope=plain-to-see",
        ],
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": f"--master local[2] {conf_args} pyspark-shell"},
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )
    event_log = next(tmp_path.glob("local-*")).read_text()
    assert "plain-to-see" in event_log and secret not in event_log


def test_erasure_cascades_to_transcripts_and_is_idempotent(
    spark, tiny, requests, tmp_path
):
    owners = [(1, 1), (1, 2), (2, 2), (3, 3), (0, 1), (4, None)]
    tables = read_tables(spark, tiny, PERSONAL_TABLES) | {
        "calls": feed(
            spark, "calls", [{"call_id": c, "agent_id": a} for c, a in owners]
        ),
        "transcripts": feed(
            spark, "transcripts", [{"call_id": c} for c in (1, 2, 3, 0, None)]
        ),
    }
    audit = erase_agents(tables, requests, tmp_path / "once")
    assert_rows(
        audit.filter("table_name IN ('calls', 'transcripts')"),
        [("calls", 6, 2, 4, 2), ("transcripts", 5, 1, 4, 1)],
    )
    outputs = read_tables(spark, tmp_path / "once", PERSONAL_TABLES)
    assert all(outputs[name].columns == tables[name].columns for name in outputs)
    assert (
        erase_agents(outputs, requests, tmp_path / "twice")
        .filter("rows_removed > 0")
        .isEmpty()
    )


def test_access_export_excludes_transcripts_with_ambiguous_owner(
    spark, tiny, requests, tmp_path
):
    owners = [
        (1, 1, 1),
        (1, 1, 1),
        (2, 2, 1),
        (2, 9, 7),
        (3, 3, 7),
        (0, 4, 1),
        (5, 5, 1),
        (6, 5, 7),
    ]
    calls = [{"call_id": c, "transcript_id": t, "agent_id": a} for c, t, a in owners]
    transcript_keys = [(1, 1), (1, 3), (2, 2), (3, 3), (0, 4), (5, 5), (None, 1)]
    tables = read_tables(spark, tiny, PERSONAL_TABLES) | {
        "calls": feed(spark, "calls", calls),
        "transcripts": feed(
            spark,
            "transcripts",
            [{"call_id": c, "transcript_id": t} for c, t in transcript_keys],
        ),
    }
    summary = export_records(
        tables, with_columns(requests, request_type="'access'"), tmp_path
    )
    counts = summary.select(
        "agent_id", "calls_rows", "transcripts_rows", "transcripts_withheld"
    )
    assert_rows(counts, [(1, 5, 1, 3), (2, 0, 0, 0), (3, 0, 0, 0)])
    expected = (
        tables["transcripts"].filter("row_no = 1").selectExpr("1L AS requester", "*")
    )
    assert_rows(read_table(spark, tmp_path, "transcripts"), expected)


def test_retention_removes_only_expired_text_not_on_hold(spark, requests, tmp_path):
    cutoff = NOON - datetime.timedelta(days=2)
    expired_ts = cutoff - datetime.timedelta(microseconds=1)
    rows = [{"received_at": ts} for ts in (expired_ts, expired_ts, cutoff, NOON)]
    transcripts = feed(spark, "transcripts", rows)
    calls = feed(spark, "calls", [{"agent_id": 1}, {"agent_id": 2}])
    expire_texts(transcripts, calls, requests, tmp_path, retention_days=2)
    expected = with_columns(
        transcripts, transcript_text="if(row_no = 1, NULL, transcript_text)"
    )
    assert_rows(Journal(spark, tmp_path).latest.table("transcripts"), expected)
