"""Integration tests for the five-stage corpus pipeline."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from shiftgauge.operators.frames import create_small_df
from tests.llm.corpora import (
    assert_preserves_columns,
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    make_sentence,
)


def write_data_folder(spark, path, rows) -> str:
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    benchmark_rows = [(1, make_sentence("question", 15)), (2, None)]
    create_small_df(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_every_stage(spark, ids_of, tmp_path):
    clean_text = make_sentence("clean", 900)
    story_text = make_sentence("story", 100)
    # The email address is synthetic.
    rows = [
        (1, clean_text),
        (2, "BUY!! " + make_sentence("junk", 40).replace(" ", "!! ")),
        (3, f"Home | News | Contact\n{story_text}"),
        (4, f"{story_text} Indeed."),
        (5, f"{make_sentence('leak', 50)} {make_sentence('question', 15)}"),
        (6, f"{make_sentence('private', 30)} Write to someone@example.org today."),
        *make_edge_case_rows(),
    ]
    packed_ids = defaultdict(list)
    pieces_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, rows))
    for piece in pieces_df.sort("start").collect():
        packed_ids[piece.doc_id, piece.doc_tokens] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    expected = [
        (1, clean_text),
        (3, story_text),
        (6, f"{make_sentence('private', 30)} Write to [REDACTED] today."),
        (903, make_sentence("repeated", 70)),
        (903, make_sentence("same id", 60)),
        (None, make_sentence("no id", 60)),
        (904, make_sentence("long", 30_000)),
    ]
    assert packed_ids == {
        (doc_id, len(ids_of(text))): ids_of(text) for doc_id, text in expected
    }


@pytest.mark.parametrize(
    ("name", "wordless", "copies"),
    [
        ("quality_rules", 0, 2),
        ("near_duplicates", 3, 1),
        ("decontamination", 3, 2),
        ("personal_data", 3, 2),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, wordless, copies
):
    data_dir = write_data_folder(spark, tmp_path, make_edge_case_rows())
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert_preserves_columns(result_df, docs_df)
    row_counts = count_row_occurrences(result_df, "doc_id", "text")
    assert row_counts <= Counter(make_edge_case_rows())
    assert (
        row_counts[900, None] + row_counts[901, ""] + row_counts[None, None] == wordless
    )
    assert row_counts[903, make_sentence("repeated", 70)] == copies
    assert (
        row_counts[None, make_sentence("no id", 60)]
        == row_counts[904, make_sentence("long", 30_000)]
        == 1
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).count() == 0
    )
