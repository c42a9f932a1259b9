"""Tests for word hashing, tokenization, array expressions, salted joins and connected components."""

from __future__ import annotations

import os
import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftgauge.llm import tokens
from shiftgauge.llm.components import connected_components
from shiftgauge.llm.expressions import covered_length, merge_spans, running_sums
from shiftgauge.llm.tables import join_salted
from shiftgauge.llm.tasks import rebatch
from shiftgauge.llm.words import LOWER_CASE, TokenizedTexts, hash_windows
from shiftgauge.operators.frames import create_small_df
from tests.llm.corpora import folded, make_sentence, make_ngrams, split_words

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\xa0\u2003\u3000\x85aBé😀1.<",
    "'s",
    "  ",
    "<|endoftext|>",
    "long" * 5,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
)


@given(TEXTS, st.integers(1, 7))
@settings(deadline=None, database=None)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, size):
    tokenized = TokenizedTexts.split([text.encode() for text in texts], LOWER_CASE)
    expected = [word for text in texts for word in split_words(folded(text))]
    assert [term.decode() for term in tokenized.terms().to_pylist()] == expected
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    ngrams = make_ngrams(expected, size)
    hashes = hash_windows(tokenized.hashes(), size).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def encode_texts(encoder: tokens.Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode([text.encode() for text in texts])
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_word_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 40)
    for seed in range(8):
        text = make_sentence(seed, 100, vocabulary=150)
        assert encode_texts(encoder, [text]) == [ids_of(text)]


def test_invalid_utf8_bytes_become_replacement_characters(encoder, ids_of):
    assert encoder.encode([b"caf\xe9 \xff au"])[0].tolist() == ids_of(
        "caf\ufffd \ufffd au"
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    text = "Two  Words\nand more"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(tokens.Encoder.load(spark, path, end_id=7), [text, ""]) == [
        [*expected, 7],
        [7],
    ]


@pytest.mark.parametrize("rows_per_batch", [1, 2, 3, 100])
def test_rebatch_is_independent_of_input_batch_size(rows_per_batch):
    batches = pa.table({"size": [4, 6, 0, 3, 30, 9, 0, 2, 1]}).to_batches(
        rows_per_batch
    )
    groups = rebatch(batches, lambda batch: batch["size"].to_numpy(), 10)
    assert [group["size"].to_pylist() for group in groups] == [
        [4, 6],
        [0, 3, 30],
        [9, 0, 2],
        [1],
    ]


def test_running_sums_handles_varying_array_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in range(20)]
    df = create_small_df(spark, [[values] for values in arrays], "a array<int>")
    actual = [row[0] for row in df.selectExpr(running_sums("a")).collect()]
    assert actual == [list(accumulate(values)) for values in arrays]


def test_merges_nested_and_adjacent_spans(spark):
    spans = [(20, 21), (0, 10), (2, 3), (10, 12), (2, 3), (13, 15)]
    df = create_small_df(
        spark, [[spans], [[]]], "a array<struct<start: int, end: int>>"
    )
    actual = df.selectExpr(merge_spans("a"), covered_length("a")).collect()
    assert actual == [(([0, 13, 20], [12, 15, 21]), 15), (([], []), 0)]


@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_spreads_skewed_key_across_partitions(spark):
    facts = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    key_weights = (
        facts.filter("key != 1").groupBy("key").agg(F.count("*").alias("weight"))
    )
    joined = join_salted(facts, key_weights, "key", "id", "left")
    partition_counts = joined.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*"), F.count("weight")
    )
    _, row_counts, match_counts = zip(*partition_counts.collect())
    assert (sum(row_counts), sum(match_counts)) == (20_000, 19_999)
    assert max(row_counts) < 7_000


@pytest.mark.parametrize("links_per_task", [10**6, 150])
def test_connected_components_handles_chain_star_and_self_loops(spark, links_per_task):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(500, 700)),
        (1000, 1000),
        (7, 7),
    ]
    edges_df = create_small_df(spark, edges + edges[:5], "a bigint, b bigint")
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 500) for n in [*range(501, 700), 900]
    ]
    assert sorted(connected_components(edges_df, links_per_task).collect()) == expected


def test_long_word_hashes_depend_on_every_byte():
    texts = [b"x" * i + b"y" + b"x" * (40 - i) for i in range(41)] + [
        b"x\0",
        b"x",
        b"x\0\0",
    ]
    assert len(np.unique(TokenizedTexts.split(texts, LOWER_CASE).hashes())) == len(
        texts
    )
