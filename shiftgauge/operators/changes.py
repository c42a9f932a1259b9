"""Incremental maintenance of derived tables from signed changes.

A change is a row with ``sign`` +1 (insert) or -1 (retraction), and a table's history is all its
changes so far. The operators compute output changes from input changes, so each batch only
shuffles the rows that share a key with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.functions.sql import any_of, call, double
from shiftgauge.operators.dedupe import first_per_key
from shiftgauge.operators.frames import aggregate, explode_variants
from shiftgauge.operators.lookup import Lookup

SIGN = "sign"


def as_inserts(df: DataFrame) -> DataFrame:
    """Mark every row as an insert."""
    return df.withColumn(SIGN, F.expr("1L"))


def net(changes: DataFrame) -> DataFrame:
    """Compute net changes, dropping rows whose inserts and retractions cancel out."""
    columns = [name for name in changes.columns if name != SIGN]
    return aggregate(changes, columns, **{SIGN: f"sum({SIGN})"}).filter(f"{SIGN} != 0")


def near(history: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Filter a history to a few ranges of an integer key that cover all the changes.

    IDs tend to increase over time, so Parquet statistics let the scan skip most of the old files.
    The changes are bucketed by signed log distance from the approximate median ID, which gives at
    most 67 ranges and prevents one outlier from forcing a scan of all the IDs in between.
    """
    median_key = changes.agg(F.percentile_approx(key, 0.5, 100)).collect()[0][0] or 0
    distance = f"({key} - {double(median_key)})"
    bucket = f"signum({distance}) * floor(log(4, 4 + abs({distance}))) AS ring"
    ranges = aggregate(
        changes, [bucket], low=f"min({key})", high=f"max({key})"
    ).collect()
    return history.filter(
        any_of(f"{key} >= {low}L AND {key} <= {high}L" for _, low, high in ranges)
    )


def first_per_key_changes(
    history: DataFrame | None, changes: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Compute the changes to the row with the smallest ``order_by`` value per key.

    ``history`` must contain every earlier row that could rank first: the input's history, or just
    the output's if the input is append-only.
    """
    if history is None:
        return first_per_key(changes, [key], [order_by])
    columns = [
        order_by,
        *(name for name in changes.columns if name not in (order_by, SIGN)),
    ]
    changed_keys = Lookup(changes.select(key).distinct(), key)
    candidates = changed_keys.attach(near(history, changes, key), "left_semi")
    row_presence = aggregate(
        candidates.withColumn("_old", F.lit(1)).unionByName(
            changes.withColumn("_old", F.lit(0))
        ),
        columns,
        _was_present=f"sum({SIGN} * _old) > 0",
        _is_present=f"sum({SIGN}) > 0",
    )
    row_struct = call("struct", columns)
    first_rows = aggregate(
        row_presence,
        [key],
        _before=f"min({row_struct}) FILTER (WHERE _was_present)",
        _after=f"min({row_struct}) FILTER (WHERE _is_present)",
    )
    variants = [{"_row": "_before", SIGN: "-1L"}, {"_row": "_after", SIGN: "1L"}]
    deltas = explode_variants(
        first_rows.filter("NOT _before <=> _after"), [], variants
    ).filter("_row IS NOT NULL")
    return deltas.select("_row.*", SIGN).select(*changes.columns)


def join_changes(
    left_history: DataFrame | None,
    left_changes: DataFrame,
    right_history: DataFrame | None,
    right_changes: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Compute the incremental changes to an inner join.

    Left changes are joined with all right rows, and the left history with the right changes. For
    non-key columns present on both sides, the left column is kept.
    """

    def join_signed(left: DataFrame, right: DataFrame) -> DataFrame:
        left_non_keys = [name for name in left.columns if name not in keys]
        joined = left.join(
            right.withColumnRenamed(SIGN, "_right_sign").drop(*left_non_keys),
            list(keys),
        )
        return joined.withColumn(SIGN, F.expr(f"{SIGN} * _right_sign")).drop(
            "_right_sign"
        )

    all_right = right_changes
    if right_history is not None:
        all_right = near(right_history, left_changes, keys[0]).unionByName(
            right_changes
        )
    changes = join_signed(left_changes, all_right)
    if left_history is not None:
        old_left = near(left_history, right_changes, keys[0])
        changes = changes.unionByName(join_signed(old_left, right_changes))
    return changes
