"""Expressions for validating and parsing CSV text stored in a column.

Outside quotes, LF, CRLF or a lone CR ends a record. A quote opens a field only at its start, and is
doubled inside one. Elsewhere it is a stray quote, as in ``5" disk``, which strict RFC 4180 forbids.

Spark's own parser silently repairs malformed quoting and needs a known schema, so the text is
matched with regular expressions instead. All quantifiers are possessive: matching takes linear time
and constant stack space, regardless of input length.
"""

from __future__ import annotations

from shiftgauge.functions.sql import constant
from shiftgauge.functions.text import matches

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_STRICT_FIELD = rf'(?>{_QUOTED}|[^",\r\n]*+)'
_LOSSLESS_FIELD = rf'(?>{_QUOTED}|(?!")[^,\r\n]*+)'
_CLOSED_FIELD = rf'(?>{_QUOTED}|(?!"))[^,\r\n]*+'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _all_fields_match(text: str, pattern: str) -> str:
    return f"""(NOT contains({text}, '"') OR {matches(text, rf"{pattern}(?:[,\r\n]{pattern})*+")})"""


def strip_byte_order_mark(text: str) -> str:
    """Drop one leading byte-order mark."""
    return f"if(startswith({text}, {constant(_BYTE_ORDER_MARK)}), substr({text}, 2), {text})"


def has_valid_quoting(text: str) -> str:
    """Check whether every quote opens a field, closes one, or is escaped inside one."""
    return _all_fields_match(text, _STRICT_FIELD)


def is_unambiguous(text: str) -> str:
    """Check whether quoting is valid apart from stray quotes, which can be kept verbatim."""
    return _all_fields_match(text, _LOSSLESS_FIELD)


def has_unclosed_quote(text: str) -> str:
    """Check for an unterminated quoted field in text that starts at a record boundary."""
    return f"(NOT {_all_fields_match(text, _CLOSED_FIELD)})"


def records(text: str) -> str:
    """Split text with no unclosed quotes into records, dropping empty lines and terminators."""
    record_pattern = constant(rf"(?=[^\r\n]){_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+")
    return f"regexp_extract_all({text}, {record_pattern}, 0)"


def fields(record: str) -> str:
    """Split an unambiguous record into raw fields, preserving their quotes."""
    extracted_fields = (
        f"regexp_extract_all(concat({record}, ','), {constant(_FIELD_AND_COMMA)}, 1)"
    )
    return f"""if(contains({record}, '"'), {extracted_fields}, split({record}, ','))"""


def unquote_field(field: str) -> str:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unquoted}, {field})"""
