"""Tests for input loading, scratch storage and atomic writes."""

from __future__ import annotations

import csv
import gzip
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from shiftgauge.errors import DataError
from shiftgauge.operators.frames import with_columns, create_small_df
from shiftgauge.session import run_concurrently
from shiftgauge.sources import csv_files, csv_lines, files, incremental
from shiftgauge.sources.csv_files import read_csv, write_csv
from shiftgauge.sources.incremental import DELETED, IncrementalTables
from shiftgauge.sources.journal import Journal
from shiftgauge.sources.scratch import (
    materialize,
    materialize_result,
    get_checkpoint_dir,
)
from shiftgauge.sources.tables import load_feeds
from tests.building import make_feed_rows, write_folder
from tests.comparing import assert_rows

# Synthetic strings covering CSV edge cases.
TEXTS = [
    " padded\t",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "é🙂",
    "#x",
]


@pytest.fixture
def splitting(spark):
    """Return a session that reads every file as many input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "7")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    return session


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (row_no, text, "end")
        for row_no, text in enumerate([*TEXTS, " N/A", "x" * 90_000])
    ]
    write_csv(
        create_small_df(spark, rows, "row_no long, text string, last string"),
        f"{tmp_path}/t",
    )
    assert_rows(read_csv(spark, f"{tmp_path}/t"), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_preserves_values_and_row_order(spark, tmp_path, line_end):
    with open(tmp_path / "t.csv", "w", encoding="utf-8-sig", newline="") as file:
        records = [
            ("first.name", "last"),
            *((text, text) for text in TEXTS),
            ("?", "NULL"),
        ]
        csv.writer(file, lineterminator=line_end).writerows(records)
    df = read_csv(spark, f"{tmp_path}/t.csv")
    assert df.columns == ["row_no", "first.name", "last"]
    assert_rows(df, [(n, text, text) for n, text in enumerate([*TEXTS, None], start=1)])


def test_records_are_numbered_across_files_and_splits(splitting, tmp_path):
    for name, numbers in {
        "a": range(1, 4),
        "b": range(4, 900),
        "c": range(900, 950),
    }.items():
        (tmp_path / f"{name}.csv").write_text(
            "n\n" + "".join(f"{n}\n" for n in numbers)
        )
    df = read_csv(splitting, str(tmp_path))
    assert_rows(df, [(n, str(n)) for n in range(1, 950)])


@pytest.mark.parametrize(
    ("line_end", "first_column"), [("\n", "row_no"), ("\r\n", "a.b")]
)
def test_multiline_records_are_parsed_across_splits(
    splitting, tmp_path, line_end, first_column
):
    rng = random.Random(4)
    texts = [*TEXTS, "\n\nblank lines\n\n", '"\n"', "x\n" * 500]
    records = [(n, rng.choice(texts), rng.choice(texts)) for n in range(1, 61)]
    for name, part in {"a": records[:45], "b": records[45:]}.items():
        with open(
            tmp_path / f"{name}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            rows = [(first_column, "one", "two"), *part[:3], (), *part[3:]]
            csv.writer(file, lineterminator=line_end).writerows(rows)
    numbered_records = [(n, str(n), *cells) for n, *cells in records]
    df = read_csv(splitting, str(tmp_path))
    assert_rows(df, records if first_column == "row_no" else numbered_records)


def test_unescaped_quotes_do_not_merge_records(splitting, tmp_path):
    (tmp_path / "t.csv").write_text('n,item\n1,5" disk\n2,"a\nb"\n3,3" disk\n')
    df = read_csv(splitting, str(tmp_path)).select("row_no", "item")
    assert_rows(df, [(1, '5" disk'), (2, "a\nb"), (3, '3" disk')])


def test_only_lines_with_quotes_are_chained(spark, tmp_path, monkeypatch):
    original_chain, row_counts = csv_lines._chain, []
    monkeypatch.setattr(
        csv_lines,
        "_chain",
        lambda df, over: row_counts.append(df.count()) or original_chain(df, over),
    )
    texts = [*["plain"] * 300, "one\n" + "more\n" * 300 + "end", *["plain"] * 300]
    with open(tmp_path / "t.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [text] for text in ["note", *texts]
        )
    assert_rows(read_csv(spark, f"{tmp_path}/t.csv"), list(enumerate(texts, start=1)))
    assert row_counts == [3, 1]


def test_header_detection_does_not_sort_records(spark, tmp_path, monkeypatch):
    original_aggregate = csv_files.aggregate
    row_counts = []

    def spy_aggregate(df, keys, **measures):
        if "fields" in measures:
            row_counts.append(df.count())
        return original_aggregate(df, keys, **measures)

    monkeypatch.setattr(csv_files, "aggregate", spy_aggregate)
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text("\n" * 9 + "note\n" + "plain\n" * 20)
    assert_rows(read_csv(spark, str(tmp_path)).select("note"), [("plain",)] * 40)
    assert row_counts == [2]


def make_irregular_csv() -> str:
    """Generate CSV with blank cells, mixed line endings, unescaped quotes and multiline fields."""
    rng = random.Random(9)
    cells = [
        "",
        "   ",
        "x",
        '5" disk',
        'a""b"',
        '"p\nq"',
        '""',
        '",\n,"',
        '"\r\n""\n\n"',
        '"a\rb"',
    ]
    line_endings = ["\n", "\n", "\r\n", "\r", "\n\n"]
    rows = [
        ",".join(rng.choices(cells, k=rng.randint(1, 4))) + rng.choice(line_endings)
        for _ in range(300)
    ]
    return "".join(['a,b,c,d\n1,x\r\n   \n1,5" disk,"p\nq",3" disk\n', *rows])


@pytest.mark.parametrize(
    "way", ["whole", "split", "split without broadcasts", "compressed"]
)
def test_csv_parsing_is_consistent_across_read_modes(request, tmp_path, way):
    session = request.getfixturevalue("spark" if way == "whole" else "splitting")
    if way.endswith("broadcasts"):
        request.getfixturevalue("as_if_huge")
    text = make_irregular_csv()
    path = tmp_path / ("t.csv.gz" if way == "compressed" else "t.csv")
    path.write_bytes(
        gzip.compress(text.encode()) if way == "compressed" else text.encode()
    )
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    padded = [
        [cell or None for cell in [*record, "", "", ""][:4]] for record in records
    ]
    assert_rows(
        read_csv(session, str(path)),
        [(n, *row) for n, row in enumerate(padded, start=1)],
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("team\nAtención\n".encode("latin-1"), "1 lines are not UTF-8"),
        (
            b"row_no,a\n1,x\n,y\nz,y\n1,x\n",
            "3 records have a missing, unreadable or repeated row_no",
        ),
        (b"received_at,a\nsoon,x\n,y\n", "1 records have an unreadable received_at"),
        (b'a,b\n1,"cut off\n2,"again\n', "text after a closing quote"),
        (b'a\n"' + b"runs on\n" * 20 + b'"\n', "runs on for 163 bytes"),
    ],
)
def test_invalid_csv_raises_data_error(
    spark, tmp_path, monkeypatch, content, complaint
):
    # The inputs are synthetic and intentionally malformed.
    monkeypatch.setattr(csv_lines, "MAX_RECORD_BYTES", 100)
    (tmp_path / "t.csv").write_bytes(content)
    with pytest.raises(DataError, match=complaint):
        read_csv(spark, f"{tmp_path}/t.csv")


def test_rejects_mismatched_headers_across_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(DataError, match="headers differ"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("session", ["spark", "splitting"])
def test_rejects_malformed_or_empty_feeds(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    # The inputs are synthetic and intentionally malformed.
    contents = {
        "agents": "a,b\n1,2,3\n",
        "calls": 'a,b\n"cut off,2\n3,4\n',
        "timeoff": "",
        "transcripts": 'a,b\n1,"cut off\n3,4\n',
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_text(content)
    with pytest.raises(DataError) as exc_info:
        load_feeds(spark, tmp_path, contents)
    assert [problem.split(" (")[0] for problem in exc_info.value.problems] == [
        f"{name} is unreadable" for name in contents
    ]


def test_short_records_and_unnamed_columns_are_loaded(spark, tmp_path):
    (tmp_path / "t.csv").write_text(',a,b\n0,x,y\n1,"short, quoted"\n')
    df = read_csv(spark, f"{tmp_path}/t.csv")
    assert_rows(df, [(1, "0", "x", "y"), (2, "1", "short, quoted", None)])


def test_null_markers_are_configurable(spark, tmp_path):
    (tmp_path / "t.csv").write_text("row_no,cell\n1,N/A\n2,nil\n")
    assert_rows(read_csv(spark, f"{tmp_path}/t.csv", ["nil"]), [(1, "N/A"), (2, None)])


def test_single_error_reports_all_invalid_inputs(spark, tmp_path):
    write_folder(tmp_path, {"agents": make_feed_rows("agents", [{}])})
    (tmp_path / "timeoff.csv").write_text(
        "timeoff_id,agent_id,pto_balance_hours\n1,1,1\n"
    )
    (tmp_path / "calls.parquet").write_text("deliberately not Parquet")
    with pytest.raises(DataError) as exc_info:
        load_feeds(spark, str(tmp_path))
    calls_error, labels_error, timeoff_error, transcripts_error = (
        exc_info.value.problems
    )
    assert calls_error.startswith("calls is unreadable")
    assert labels_error.startswith("daily_labels is absent")
    assert transcripts_error.startswith("transcripts is absent")
    assert timeoff_error.endswith(
        "last_pto_date, pto_used_hours_30d, vacation_days_available"
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in paths
    )


def test_materialize_result_deletes_only_its_intermediate_tables(spark):
    def exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    existing_df = materialize(spark.range(1), "earlier")
    intermediate_dfs = []

    def compute():
        intermediate_dfs.extend(
            run_concurrently(spark, *[lambda: materialize(existing_df, "step")] * 2)
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    assert materialize_result(spark, compute, "result").count() == 2
    assert exists(existing_df) and not any(map(exists, intermediate_dfs))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_write_document_does_not_overwrite(spark, tmp_path):
    path = f"{tmp_path}/report.json"
    files.write_document(spark, path, {"text": "é"})
    with pytest.raises(FileExistsError):
        files.write_document(spark, path, {"text": "other"})
    assert files.read_json_document(spark, path) == {"text": "é"}
    assert files.children(spark, str(tmp_path)) == ["report.json"]


def test_interrupted_job_preserves_previous_output(spark, tmp_path):
    Journal(spark, tmp_path).replace({"t": spark.range(1)})
    with pytest.raises(KeyboardInterrupt), Journal(spark, tmp_path).publish() as entry:
        entry.write_table("t", spark.range(2))
        raise KeyboardInterrupt
    assert Journal(spark, tmp_path).latest.table("t").count() == 1

    Journal(spark, tmp_path).replace({"t": spark.range(3)})
    reopened = Journal(spark, tmp_path)
    assert reopened.appended("t").count() == 3
    assert len(reopened.superseded()) == 2
    assert reopened.latest.path() not in reopened.superseded()


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = Journal(spark, tmp_path)
    second_writer = Journal(spark, tmp_path)
    first_writer.replace({"t": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.replace({"t": spark.range(2)})
    assert Journal(spark, tmp_path).latest.table("t").count() == 1


def test_upserts_update_delete_and_reinsert_rows(spark, tmp_path):
    tables = IncrementalTables(spark, tmp_path, {"t": ["k"]})
    schema = f"k int, v string, {DELETED} boolean"
    for rows in (
        [(1, "a", False), (2, "b", False), (3, "c", False), (4, "d", False)],
        [(1, "A", False), (2, None, True), (3, None, True)],
        [(3, "C", False), (5, "e", False)],
    ):
        with tables.append() as entry:
            entry.write_table("t", create_small_df(spark, rows, schema))
    current_df = IncrementalTables(spark, tmp_path, {"t": ["k"]}).current("t")
    assert_rows(current_df, [(1, "A"), (3, "C"), (4, "d"), (5, "e")])


def test_compaction_skips_old_entries_and_preserves_tombstones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "COMPACTION_ENTRIES", 2)

    def open_tables() -> IncrementalTables:
        return IncrementalTables(spark, tmp_path, {"latest": ["k"]}, {"totals": ["k"]})

    for n, key in enumerate([1, 2, 3, 2, 1, 3, 4], start=1):
        batch_df = create_small_df(spark, [(key, n)], "k int, n long")
        upsert_df = with_columns(batch_df, **{DELETED: "n = 5"})
        with open_tables().append() as entry:
            entry.write_tables(
                {"latest": upsert_df, "totals": batch_df, "log": batch_df}
            )

    tables = open_tables()
    assert [entry.table("log").count() for entry in tables.entries] == [4, 2, 1]
    assert_rows(tables.current("latest"), [(2, 4), (3, 6), (4, 7)])
    assert_rows(tables.entries[0].table("totals"), [(1, 1), (2, 6), (3, 3)])
