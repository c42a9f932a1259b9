"""Tests for the corpus operators' command-line interface."""

from __future__ import annotations

import os

import pytest

from shiftgauge.llm.cli import main
from shiftgauge.llm.token_files import read_token_files
from shiftgauge.operators.frames import create_small_df
from tests.llm.corpora import count_row_occurrences, documents, make_sentence

SAMPLE_TEXT = make_sentence("story", 60)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a command on a table in ``tmp_path`` and returns the output path."""
    rows = [(1, SAMPLE_TEXT), (2, f"{SAMPLE_TEXT}\nRead more"), (3, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/docs")

    def run_command(name: str, source: str, *options: str) -> str:
        output_path = f"{tmp_path}/{name}"
        assert (
            main(
                [
                    name,
                    f"--input={tmp_path}/{source}",
                    f"--output={output_path}",
                    *options,
                ]
            )
            == 0
        )
        return output_path

    return run_command


def test_commands_can_be_chained(spark, run, ids_of):
    tokenizer_option = f"--tokenizer={os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    cleaned_path = run("clean", "docs")
    n_tokens = len(ids_of(SAMPLE_TEXT))
    encoded = read_token_files(spark, run("encode", "clean", tokenizer_option))
    assert set(count_row_occurrences(encoded, "doc_id", "start")) == {
        (1, 0),
        (2, n_tokens),
    }
    sequences = spark.read.parquet(
        run("pack", "clean", tokenizer_option, "--capacity=64")
    )
    assert sequences.selectExpr("sum(n_tokens)", "max(n_tokens)").first() == (
        2 * n_tokens,
        64,
    )
    scores = spark.read.parquet(run("score", "docs", f"--training={cleaned_path}"))
    counts = count_row_occurrences(scores, "doc_id", "n_tokens", "n_known")
    assert set(counts) == {(1, 61, 61), (2, 63, 61), (3, 1, 1)}


@pytest.mark.parametrize(
    ("name", "second"),
    [
        ("dedupe", []),
        ("trim", [(2, "Read more")]),
        ("mask", [(2, f"{SAMPLE_TEXT}\nRead more")]),
    ],
    ids=["dedupe", "trim", "mask"],
)
def test_text_commands_write_expected_documents(spark, run, name, second):
    actual = count_row_occurrences(
        spark.read.parquet(run(name, "docs")), "doc_id", "text"
    )
    assert set(actual) == {(1, SAMPLE_TEXT), *second, (3, None)}


def test_decontaminate_uses_benchmark_option(spark, run, tmp_path):
    items = create_small_df(spark, [(1, "read MORE")], "item_id bigint, text string")
    items.write.parquet(f"{tmp_path}/items")
    decontaminated = spark.read.parquet(
        run("decontaminate", "docs", f"--benchmark={tmp_path}/items")
    )
    assert set(count_row_occurrences(decontaminated, "doc_id")) == {(1,), (3,)}


def test_urls_archive_and_salvage_commands_process_pages(spark, run, tmp_path):
    rows = [(n, f"http://bets.example/{n}", "<p>same</p>", "block") for n in range(12)]
    pages = create_small_df(
        spark, rows, "page_id bigint, url string, html string, verdict string"
    )
    pages.write.parquet(f"{tmp_path}/pages")
    classified = spark.read.parquet(run("urls", "pages", f"--labels={tmp_path}/pages"))
    assert count_row_occurrences(classified, "verdict") == {("block",): 12}
    run("archive", "pages")
    assert count_row_occurrences(
        spark.read.parquet(run("salvage", "archive")), "problem"
    ) == {(None,): 12}


@pytest.mark.usefixtures("spark")
def test_fails_fast_if_output_path_exists(tmp_path, capsys):
    assert main(["clean", f"--input={tmp_path}/absent", f"--output={tmp_path}"]) == 1
    assert "choose a new destination" in capsys.readouterr().err
