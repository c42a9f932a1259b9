"""Helpers for building and checking small synthetic corpora."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.operators.frames import create_small_df

# Extra input columns whose names collide with the operators' internal columns.
COLLIDING_COLUMNS = "original document spans starts ends kept n_words weight lines words held_out a.b".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def make_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def make_sentence(seed: object, length: int, vocabulary: int = 50_000) -> str:
    """Generate a sentence of ``length`` alphabetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    numbers = " ".join(str(rng.randrange(vocabulary)) for _ in range(length))
    return numbers.translate(str.maketrans(string.digits, "aeioubdklm")) + "."


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows that cover edge cases in texts and ids.

    Includes null, empty and very long texts, unusual characters, and null, duplicate and extreme ids.
    """
    duplicate_row = (903, make_sentence("repeated", 70))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        duplicate_row,
        duplicate_row,
        (903, make_sentence("same id", 60)),
        (None, make_sentence("no id", 60)),
        (None, duplicate_row[1]),
        (None, None),
        (-(2**63), "One"),
        (
            2**63 - 1,
            "\ufeffÉCOLE École école İ ß 😀😀 a\u00a0b c\u2028d e\x00f\x1cg\x85h. " * 3,
        ),
        (904, make_sentence("long", 30_000)),
        (905, "x" * 20_000 + " " + "x" * 19_999 + "y"),
        (906, "la " * 3_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows, adding null and colliding columns."""
    df = create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    extra_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("bigint"),
    }
    return df.withColumns(
        extra_columns | {name: F.lit("mine") for name in COLLIDING_COLUMNS}
    )


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over the given columns (all by default)."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_preserves_columns(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert set(
        count_row_occurrences(result, *(f"`{name}`" for name in COLLIDING_COLUMNS))
    ) <= {("mine",) * len(COLLIDING_COLUMNS)}
