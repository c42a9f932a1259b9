"""Text expressions."""

from __future__ import annotations

from shiftgauge.functions.sql import constant

# The characters with the Unicode White_Space property. Spark's own trim strips only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {constant(WHITE_SPACE)})"


def matches(text: str, pattern: str) -> str:
    """Check for a full regex match. Unlike ``$``, this does not ignore a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {constant(anchored)})"
