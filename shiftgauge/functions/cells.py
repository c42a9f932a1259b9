"""Strict parsers for untrusted string cells.

Spark's casts are too permissive for file exports: they accept ``1d`` as a number and
``2026-03-05 late`` as a date. Each parser therefore validates the format first and returns null for
malformed input. A fast path for the most common format is tried before the general pattern.
"""

from __future__ import annotations

from shiftgauge.functions.sql import all_of, constant, double, is_one_of
from shiftgauge.functions.text import matches, trim_whitespace
from shiftgauge.schema import MISSING_MARKERS, ColumnRule, ColumnType

# Numbers of this magnitude or greater are treated as invalid measurements.
NUMBER_LIMIT = 1e12

_PADDING = r"\p{IsWhite_Space}*+"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE = r"(?!0000)(?:[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ]" + _TIME + ")?)"
_DATE_PARTS = r"\A([0-9]{4})-?([0-9]{2})-?([0-9]{2}).*"
_TRUE = "(?i:true|1|yes|y)"
_FALSE = "(?i:false|0|no|n)"


def _matches_with_padding(cell: str, pattern: str) -> str:
    return matches(cell, f"{_PADDING}(?:{pattern}){_PADDING}")


def is_missing(cell: str) -> str:
    """Check whether a string cell is null, empty or a missing-value marker. Never null."""
    return f"({cell} IS NULL OR {is_one_of(cell, ('', *MISSING_MARKERS))})"


def parse_id(cell: str) -> str:
    """Parse an integer without casting through double, preserving full 64-bit precision."""
    pattern = constant(rf"\A{_PADDING}([+-]?[0-9]++)(?:\.0*+)?{_PADDING}\z")
    return f"""CASE
        WHEN {matches(cell, "[0-9]{1,18}")} THEN bigint({cell})
        WHEN {cell} RLIKE {pattern} THEN try_cast(regexp_extract({cell}, {pattern}) AS BIGINT)
    END"""


def _parse_decimal(cell: str, fast_path_pattern: str, fast_path_expr: str) -> str:
    fallback_expr = f"double({trim_whitespace(cell)})"
    return f"""CASE
        WHEN {matches(cell, fast_path_pattern)} THEN {fast_path_expr}
        WHEN {_matches_with_padding(cell, _NUMBER)}
            THEN if(abs({fallback_expr}) < {double(NUMBER_LIMIT)}, {fallback_expr}, NULL)
    END + 0D"""


def parse_number(cell: str) -> str:
    """Parse an ASCII decimal with optional sign, fraction and exponent."""
    return _parse_decimal(cell, r"-?[0-9]\.[0-9]++", f"double({cell})")


def parse_whole(cell: str) -> str:
    """Parse like ``parse_number``, with a fast path for digit-only input."""
    return _parse_decimal(cell, "[0-9]{1,9}", f"double(int({cell}))")


def parse_date(cell: str) -> str:
    """Parse a valid YYYYMMDD or YYYY-MM-DD date, dropping an optional time after the latter."""
    iso_date = (
        f"regexp_replace({trim_whitespace(cell)}, {constant(_DATE_PARTS)}, '$1-$2-$3')"
    )
    return f"""try_cast(CASE
        WHEN {matches(cell, "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}")} THEN {cell}
        WHEN {_matches_with_padding(cell, _DATE)} THEN {iso_date}
    END AS DATE)"""


def parse_flag(cell: str) -> str:
    """Parse true/1/yes/y or false/0/no/n as a boolean, case-insensitively."""
    return f"""CASE
        WHEN {_matches_with_padding(cell, _FALSE)} THEN false
        WHEN {_matches_with_padding(cell, _TRUE)} THEN true
    END"""


def parse_text(cell: str) -> str:
    """Return the trimmed text, or null if the cell is missing or blank."""
    already_trimmed_checks = (
        f"substr(binary({cell}), {pos}, 1) BETWEEN X'21' AND X'7E'" for pos in (1, -1)
    )
    return f"""CASE
        WHEN {is_missing(cell)} THEN NULL
        WHEN {all_of(already_trimmed_checks)} THEN {cell}
        ELSE nullif({trim_whitespace(cell)}, '')
    END"""


PARSERS = {
    ColumnType.ID: parse_id,
    ColumnType.WHOLE: parse_whole,
    ColumnType.NUMBER: parse_number,
    ColumnType.DATE: parse_date,
    ColumnType.TEXT: parse_text,
    ColumnType.FLAG: parse_flag,
}


def is_valid(value: str, rule: ColumnRule) -> str:
    """Check that a parsed value is non-null and in the rule's range or allowed set. Never null."""
    conditions = [f"{value} IS NOT NULL"]
    if rule.minimum is not None:
        conditions.append(f"{value} >= {rule.minimum}")
    if rule.maximum is not None:
        conditions.append(f"{value} <= {rule.maximum}")
    if rule.allowed:
        conditions.append(is_one_of(value, rule.allowed))
    return all_of(conditions)
