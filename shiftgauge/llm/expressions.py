"""SQL expression builders for array columns. All expressions are subquadratic in array length."""

from __future__ import annotations


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    A column alias is not enough: Spark may inline it into a lambda and evaluate it per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def array_sum(values: str) -> str:
    """Return SQL for the sum of an integer array."""
    return f"aggregate({values}, 0L, (so_far, addend) -> so_far + addend)"


def running_sums(values: str) -> str:
    """Return SQL for the inclusive prefix sums of an array, using a Hillis-Steele scan."""
    step = "transform(sums, (term, at) -> term + coalesce(get(sums, at - shiftleft(1, pass)), 0))"
    passes = "sequence(0, int(log2(size(terms) + 1)))"
    return let("terms", values, f"aggregate({passes}, terms, (sums, pass) -> {step})")


def merge_spans(spans: str) -> str:
    """Return SQL that merges overlapping or adjacent ``start``/``end`` structs in an array.

    The result is a struct of two sorted arrays, ``starts`` and ``ends``. Starts and ends are sorted
    independently, so there is a gap wherever a start is greater than the preceding end.
    """
    starts = "filter(los, (lo, at) -> coalesce(lo > get(his, at - 1), true))"
    ends = "filter(his, (hi, at) -> coalesce(get(los, at + 1) > hi, true))"
    merged_spans = f"named_struct('starts', {starts}, 'ends', {ends})"
    merge_expr = let(
        "los",
        "sort_array(parts.start)",
        let("his", "sort_array(parts.end)", merged_spans),
    )
    return let("parts", spans, merge_expr)


def covered_length(spans: str) -> str:
    """Return SQL counting the distinct positions covered by an array of ``start``/``end`` structs."""
    length = f"{array_sum('united.ends')} - {array_sum('united.starts')}"
    return let("united", merge_spans(spans), length)
