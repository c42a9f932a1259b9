"""Date expressions that do not depend on the session's time zone."""

from __future__ import annotations


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return (
        f"date_from_unix_date(int(floor(unix_seconds(timestamp({timestamp})) / 86400)))"
    )


def week_start(day: str) -> str:
    """Return the Monday on or before a date."""
    return f"trunc({day}, 'WEEK')"


def is_weekend(day: str) -> str:
    """Check whether a date is a Saturday or Sunday."""
    return f"(weekday({day}) >= 5)"
