"""Hashes of schemas, rows and whole tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from shiftgauge.functions.sql import array_of, call, constant, struct_of


def hash_column_names(names: str) -> str:
    """Fingerprint a schema: the SHA-256 of its sorted column names, one per line."""
    return rf"sha2(concat_ws('\n', sort_array({names})), 256)"


def hash_halves(values: Iterable[str]) -> dict[str, str]:
    """Return two 64-bit hashes of the values, used as a key to avoid shuffling long strings.

    Null flags are included because ``xxhash64`` skips nulls.
    """
    hash_inputs = [expr for value in values for expr in (value, f"{value} IS NULL")]
    return {
        half: call("xxhash64", [constant(half), *hash_inputs])
        for half in ("high", "low")
    }


def content_hash(values: Iterable[str]) -> str:
    """Combine the two ``hash_halves`` into a single struct."""
    return struct_of(hash_halves(values))


def table_digest(values: Sequence[str]) -> str:
    """Aggregate ``values`` into a 64-digit hex digest that depends only on the multiset of rows.

    Row hashes are summed, which allows partial aggregation in each task. Unlike with XOR,
    duplicate rows do not cancel out. The digest detects changes but is not tamper-proof.
    """
    sums = (
        f"string(sum(CAST({half} AS DECIMAL(38, 0))))"
        for half in hash_halves(values).values()
    )
    return f"sha2(concat_ws(':', string(count(*)), {array_of(sums)}), 256)"
