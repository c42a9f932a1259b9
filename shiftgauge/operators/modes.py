"""Commonest values. Ties go to the smallest, and unlike with ``mode`` no task holds them all."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.functions.hashing import content_hash
from shiftgauge.operators.frames import (
    aggregate,
    with_columns,
    filter_without_pushdown,
    explode_variants,
)
from shiftgauge.operators.lookup import Lookup
from shiftgauge.sources.scratch import materialize


def compute_column_modes(rows: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Each column's commonest value as text, in one pass. Columns without any are left out."""
    if not columns:
        return {}
    variants = [
        {"series": str(index), "value": f"string({name})"}
        for index, name in enumerate(columns)
    ]
    values = explode_variants(rows, [], variants).filter("value IS NOT NULL")
    counts = aggregate(values, ["series", "value"], rarity="-count(*)")
    winners = aggregate(counts, ["series"], value="min(struct(rarity, value)).value")
    return {columns[series]: value for series, value in winners.collect()}


def text_hash(text: str) -> str:
    """SQL: what ``commonest_text`` counts in place of a text, or null for none."""
    return f"if({text} IS NULL, NULL, {content_hash([text])})"


def _add_text_hash(texts: DataFrame) -> DataFrame:
    return with_columns(texts.toDF("text"), hash=text_hash("text"))


def compute_text_mode(
    texts: DataFrame,
    hashes: DataFrame | None = None,
    counted: Callable[[], DataFrame] | None = None,
) -> str | None:
    """The commonest of one column of long texts. Only their hashes are shuffled to count them.

    ``hashes`` is one column with the texts' ``text_hash`` values, if those are at hand already. If
    they stand for only some of the texts, ``counted`` gives those. It is called only if none of
    them repeats, since a repeated text can be found by its hash among all.
    """
    hashed = _add_text_hash(texts)
    counts = aggregate(
        hashed if hashes is None else hashes.toDF("hash"), ["hash"], n="count(hash)"
    )
    leaders = counts.filter("n > 0").orderBy(F.desc("n")).take(2)
    if not leaders:
        return None
    if len(leaders) == 1 or leaders[0].n > leaders[1].n:
        high, low = leaders[0].hash
        return (
            filter_without_pushdown(
                hashed, f"hash.high = {high}L AND hash.low = {low}L"
            )
            .first()
            .text
        )
    if leaders[0].n > 1:
        tied = materialize(
            counts.filter(F.col("n") == leaders[0].n).drop("n"), "tied-texts"
        )
        hashed = Lookup(tied, "hash").attach(hashed, "left_semi")
    elif counted:
        hashed = _add_text_hash(counted())
    return hashed.filter("text IS NOT NULL").select("text").orderBy("text").first().text
