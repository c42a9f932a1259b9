"""Builders for SQL literals, identifiers and compound expressions. All quoting is done here."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping


def identifier(name: str) -> str:
    """Quote a column name, which in a source file may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def constant(value: str | int) -> str:
    """Build a literal for a hard-coded string or integer."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def double(number: float) -> str:
    """Build a double literal. Without the suffix, Spark would parse ``0.1`` as a decimal."""
    return f"({float(number)!r}D)"


def day_literal(day: datetime.date | None) -> str:
    """Build a date literal. ``lit`` fails for years before 1000, which typos can produce."""
    return "date(NULL)" if day is None else f"DATE '{day.isoformat()}'"


def call(function: str, arguments: Iterable[str]) -> str:
    """Build a SQL function call with the given arguments."""
    return f"{function}({', '.join(arguments)})"


def array_of(values: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return call("array", values)


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return call(
        "named_struct", (f"{constant(name)}, {value}" for name, value in fields.items())
    )


def _chain(operator: str, operands: Iterable[str], default: str) -> str:
    return (
        "("
        + (f" {operator} ".join(f"({operand})" for operand in operands) or default)
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND."""
    return _chain("AND", conditions, "true")


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR."""
    return _chain("OR", conditions, "false")


def sum_of(terms: Iterable[str]) -> str:
    """Build a row-wise sum of the terms, evaluated from left to right."""
    return _chain("+", terms, "0")


def case_when(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the value of the first matching branch."""
    cases = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches.items()
    )
    return f"CASE {cases} ELSE {otherwise} END"


def all_not_null(columns: Iterable[str]) -> str:
    """Check whether all columns are non-null."""
    return all_of(f"{name} IS NOT NULL" for name in columns)


def is_one_of(value: str, choices: Iterable[str | int]) -> str:
    """Check whether the value equals one of the given constants."""
    return f"({value} {call('IN', map(constant, choices))})"


def string_array(strings: Iterable[str]) -> str:
    """Build an array of string literals."""
    return f"CAST({array_of(map(constant, strings))} AS ARRAY<STRING>)"


def string_at(strings: Iterable[str], index: str) -> str:
    """Look up a string by zero-based index. The index is cheaper to shuffle than the string."""
    return f"{string_array(strings)}[{index}]"


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, preserving their order."""
    names = array_of(
        f"if({condition}, {constant(name)}, '')"
        for name, condition in conditions.items()
    )
    return f"array_remove({names}, '')"
