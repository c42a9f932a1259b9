"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.operators.frames import aggregate, materialize_report

BROADCAST_BYTES = 64 * 2**20

# Per-row overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48


class Lookup:
    """A lookup table with one row per key, whose size is estimated once to choose a join strategy.

    A small table is broadcast. For a larger one, only the hot-key rows are broadcast, so the
    matching fact rows are not shuffled, even if they are all duplicates of one row. The remaining
    fact rows use a shuffle join, which is balanced once the hot keys are removed.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        self.rows = rows
        self.key = key
        row_bytes = f"{_ROW_OVERHEAD_BYTES} + octet_length(string(struct(*)))"
        size_bytes = rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0]
        self.is_small = size_bytes <= BROADCAST_BYTES

    def attach(
        self, facts: DataFrame, how: str = "inner", skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``facts`` to the lookup table using an inner join or any type of left join.

        If given, ``skewed_like`` is used to detect hot keys, which avoids computing an expensive
        ``facts`` DataFrame just to count its keys.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.key, how)
        hot_keys = F.broadcast(
            self._hot_keys(facts if skewed_like is None else skewed_like)
        )
        if hot_keys.isEmpty():
            return facts.join(self.rows, self.key, how)

        is_hot = F.expr(f"{self.key} <=> _hot_key")
        hot_rows = F.broadcast(self.rows.join(hot_keys, is_hot, "left_semi"))
        broadcast_joined = facts.join(hot_keys, is_hot, "left_semi").join(
            hot_rows, self.key, how
        )
        shuffle_joined = facts.join(hot_keys, is_hot, "left_anti").join(
            self.rows, self.key, how
        )
        return broadcast_joined.union(shuffle_joined)

    def _hot_keys(self, facts: DataFrame) -> DataFrame:
        """Return the keys with more rows than an average shuffle partition.

        There are always fewer such keys than partitions.
        """
        threshold = facts.count() // int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        counts = aggregate(facts, [f"{self.key} AS _hot_key"], copies="count(*)")
        return materialize_report(counts.filter(f"copies > {threshold}").drop("copies"))
