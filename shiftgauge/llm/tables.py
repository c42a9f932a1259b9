"""Helpers for materializing intermediate tables and salting joins on skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.operators.frames import with_columns
from shiftgauge.sources.scratch import materialize, materialize_result

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keys with fewer rows than this are not worth salting.
_MIN_ROWS_PER_SALT = 64


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in shared storage, delete its shuffle files and return a scan of it."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def store_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate tables it stored."""
    with _eager_shuffle_cleanup(spark):
        return materialize_result(spark, compute, label)


def total(df: DataFrame, expr: str) -> int:
    """Return the sum of a SQL expression over all rows, or 0 if ``df`` is empty."""
    return df.selectExpr(f"coalesce(sum({expr}), 0)").first()[0]


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_salted(
    facts: DataFrame, lookup: DataFrame, key: str, salt_cols: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``facts`` to a materialized lookup table, salting hot keys.

    ``lookup`` must have one row per key and a ``weight`` column with that key's row count in
    ``facts``. Keys larger than half an average shuffle partition are salted by the hash of the
    facts' ``salt_cols``. There are at most two such keys per partition, which bounds the size of
    the hot key broadcast. The main join is a sort-merge join, so it can spill at any table size.
    """
    rows_per_salt = max(
        total(lookup, "weight") // (2 * shuffle_partitions(facts)), _MIN_ROWS_PER_SALT
    )
    n_salts = f"ceil(weight / {rows_per_salt})"
    hot_keys = lookup.filter(f"weight > {rows_per_salt}").selectExpr(
        key, f"{n_salts} AS _salts"
    )
    salted = with_columns(
        facts.join(F.broadcast(hot_keys), key, "left"),
        _salt=f"pmod(xxhash64({salt_cols}), coalesce(_salts, 1))",
    )
    replicated = with_columns(
        lookup, _salt=f"explode(sequence(0L, {n_salts} - 1))"
    ).hint("merge")
    return salted.drop("_salts").join(replicated, [key, "_salt"], how).drop("_salt")
