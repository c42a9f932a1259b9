"""Exceptions and argument validation helpers for jobs."""

from __future__ import annotations

import math
from collections.abc import Iterable


class DataError(ValueError):
    """Raised when input cannot be processed safely. ``problems`` lists every issue found."""

    def __init__(self, *problems: str) -> None:
        super().__init__("; ".join(problems))
        self.problems = problems


def raise_if_any(problems: Iterable[str]) -> None:
    """Raise a single ``DataError`` listing any problems, so they can all be fixed at once."""
    if messages := list(problems):
        raise DataError(*messages)


def validate_integer(name: str, value: object, minimum: int | None = None) -> None:
    """Raise ``ValueError`` if ``value`` is not an integer or is below ``minimum``."""
    if type(value) is not int:
        raise ValueError(f"{name} must be an integer, not {value!r}")
    if minimum is not None and value < minimum:
        raise ValueError(f"{name} must be at least {minimum}, not {value}")


def validate_non_negative(name: str, value: object, *, positive: bool = False) -> None:
    """Raise ``ValueError`` unless ``value`` is a finite number >= 0 (> 0 if ``positive``)."""
    is_number = isinstance(value, float) or type(value) is int
    if not is_number or not 0 <= value < math.inf or (positive and value == 0):
        expected = "positive" if positive else "non-negative"
        raise ValueError(f"{name} must be a finite, {expected} number, not {value!r}")
