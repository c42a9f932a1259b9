"""SQL expressions that detect PII and identifier-like strings in the ``text`` column.

Offsets are zero-based code point positions with exclusive ends. The patterns are possessive and
only match from the start of a run, to prevent catastrophic backtracking and stack overflows.
"""

from __future__ import annotations

from typing import NamedTuple

from shiftgauge.functions.sql import call, constant, struct_of
from shiftgauge.llm.expressions import array_sum, let, running_sums


def _passes_luhn() -> str:
    digit = "int(substring(digits, -place, 1))"
    weighted_digit = let(
        "digit", digit, "if(place % 2 = 1, digit, 2 * digit - if(digit > 4, 9, 0))"
    )
    return f"{array_sum(f'transform(sequence(1, length(digits)), place -> {weighted_digit})')} % 10 = 0"


def _digit_validator(min_digits: int, max_digits: int, condition: str = "true") -> str:
    predicate = f"if(length(digits) >= {min_digits} AND length(digits) <= {max_digits}, {condition}, false)"
    return let("digits", "regexp_replace(span.value, '[^0-9]', '')", predicate)


class EntityPattern(NamedTuple):
    """A regex with a cheap prefilter on the text and a validation predicate for each ``span``."""

    pattern: str
    is_possible: str = "true"
    is_valid: str = "true"


# PII types that can be detected by format alone.
SEED_PATTERNS = {
    "email": EntityPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_possible="contains(text, '@')",
    ),
    "ip": EntityPattern(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        is_valid=r"forall(split(span.value, '\\.'), part -> try_cast(part AS INT) <= 255)",
    ),
    "card": EntityPattern(
        r"[0-9](?:[ -]?+[0-9])++", is_valid=_digit_validator(13, 19, _passes_luhn())
    ),
    "phone": EntityPattern(
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_possible="contains(text, '+')",
        is_valid=_digit_validator(9, 15),
    ),
}

# Candidate identifiers of unknown type: groups of digits, or a single token containing a digit,
# an underscore or an at sign. Dates, year ranges and decimal numbers are excluded.
_DIGIT_GROUPS = r"[0-9]{2,}+(?:[ -][0-9]{2,}+)++(?![\p{L}_@])"
_TOKEN = r"(?=[\p{L}./+-]*+[0-9_@])[\p{L}0-9_@]++(?:[./+-]++[\p{L}0-9_@]++)*+"
_PLAIN_NUMBER = (
    r"^(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{2,4}|[12]\d{3}-[12]\d{3}|\d++\.\d++)$"
)
CANDIDATE_PATTERN = EntityPattern(
    rf"(?<![\p{{L}}0-9_@./+-])(?:{_DIGIT_GROUPS}|{_TOKEN})",
    is_valid=f"length(span.value) >= 6 AND span.value NOT RLIKE {constant(_PLAIN_NUMBER)}",
)

# Every pattern requires one of these characters, so a single scan rules out most texts.
_PREFILTER = "text RLIKE '[0-9_@]'"


def _match_spans(kind: str, entity_pattern: EntityPattern) -> str:
    """Return SQL for the valid leftmost matches, deriving offsets from match and gap lengths."""
    pattern = constant(entity_pattern.pattern)
    offset_deltas = "transform(found, (value, at) -> length(gaps[at]) + length(value))"
    end_offsets = let("gaps", f"split(text, {pattern})", running_sums(offset_deltas))
    span_fields = dict(
        kind=constant(kind), start="stop - length(value)", end="stop", value="value"
    )
    spans = f"zip_with(found, {end_offsets}, (value, stop) -> {struct_of(span_fields)})"
    valid_spans = f"if(size(found) > 0, filter({spans}, span -> {entity_pattern.is_valid}), array())"
    matches = let("found", f"regexp_extract_all(text, {pattern}, 0)", valid_spans)
    return f"if({entity_pattern.is_possible}, {matches}, array())"


def find_spans(patterns: dict[str, EntityPattern]) -> str:
    """Return SQL for an array of ``kind``, ``start``, ``end`` and ``value`` structs.

    Spans are ordered by kind, following ``patterns``, and then by start offset.
    """
    all_spans = call(
        "concat", (_match_spans(kind, pattern) for kind, pattern in patterns.items())
    )
    return f"if({_PREFILTER}, {all_spans}, array())"


def with_code_points(body: str) -> str:
    """Bind the text as UTF-32 so ``body`` can use ``excerpt`` without scanning from the start."""
    return let("points", "encode(text, 'UTF-32')", body)


def excerpt(start: str, end: str) -> str:
    """Return SQL for the text between two offsets.

    A byte-order mark is prepended so that decoding does not strip one belonging to the text.
    """
    encoded_slice = f"substring(points, 4 * ({start}) + 1, 4 * (({end}) - ({start})))"
    return f"decode(concat(X'0000FEFF', {encoded_slice}), 'UTF-32')"
