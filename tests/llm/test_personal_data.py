"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from shiftgauge.llm.personal_data import BootstrapConfig, find_personal_data, redact
from shiftgauge.llm.queries import personal_data_spans
from tests.llm.corpora import (
    assert_preserves_columns,
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    make_sentence,
)


def digits(text: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", text)))


def is_card(text: str) -> bool:
    weighted = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(text))))
    return (
        13 <= len(digits(text)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}

CALLS = [
    *(
        (
            n,
            f"{make_sentence(n, 8)} Call me on +44 20 7946 01{n:02d} {make_sentence(-n, 8)}",
        )
        for n in range(40)
    ),
    *(
        (50 + n, f"{make_sentence(n, 5)} Call me on 7946-09{n:02d} after supper.")
        for n in range(6)
    ),
    (60, "😀 Try ext_4471b after supper."),
    (61, f"The part zx-90210 broke in 2019-2020, {make_sentence(31, 8)}"),
]


def reference_seed_matches(text: str | None) -> tuple:
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def discoveries(
    spark, rows: list[tuple], config: BootstrapConfig = BootstrapConfig()
) -> set[str]:
    texts = dict(rows)
    detections = find_personal_data(documents(spark, rows), config).collect()
    return {
        texts[doc_id][start:end]
        for doc_id, spans in detections
        for kind, start, end in spans
        if kind == "identifier"
    }


def test_seed_spans_match_reference_patterns(spark):
    parts = [
        *"@@..--  ++()_%aZ😀\n0019",
        "255",
        "256",
        "1.2.3.4",
        "a@b.c",
        "4111 1111 1111 1111",
        "+4420",
    ]
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices(parts, k=40))) for n in range(400)]
    rows += [
        (-1, "a@b.c_d@e.f 0001.2.3.004 99999999999.1.1.1 1.2.3.4.5.6.7.8"),
        *make_edge_case_rows(),
    ]
    spans_df = find_personal_data(documents(spark, rows))
    actual = spans_df.selectExpr(
        "doc_id", "filter(spans, s -> s.kind != 'identifier')"
    ).collect()
    expected = Counter((doc_id, reference_seed_matches(text)) for doc_id, text in rows)
    assert (
        Counter((doc_id, tuple(map(tuple, spans))) for doc_id, spans in actual)
        == expected
    )


def test_pathological_inputs_do_not_overflow_or_hang(spark):
    repetitive_texts = [
        "7" * 300_000,
        "7 " * 150_000,
        "a" * 300_000 + "@",
        "a." * 150_000 + "_",
        "+1" + "(" * 300_000,
    ]
    rows = [
        *enumerate(repetitive_texts),
        (9, "a@b" + ".c" * 100_000),
        (10, "é 10.0.0.1 " * 10_000),
    ]
    span_counts_df = find_personal_data(documents(spark, rows)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert dict(span_counts_df.collect()) == dict.fromkeys(range(5), 0) | {
        9: 1,
        10: 10_000,
    }


@pytest.mark.usefixtures("as_if_huge")
def test_additional_bootstrap_passes_find_identifiers_in_new_contexts(spark):
    local_numbers = {f"7946-09{n:02d}" for n in range(6)}
    low_thresholds = {"min_pattern_confidence": 0.6, "min_confidence": 0.6}
    assert (
        discoveries(spark, CALLS, BootstrapConfig(passes=1, **low_thresholds))
        == local_numbers
    )
    assert discoveries(
        spark, CALLS, BootstrapConfig(passes=3, **low_thresholds)
    ) == local_numbers | {"ext_4471b"}


def test_no_pattern_is_learned_from_duplicates_of_one_seed(spark):
    rows = [(n, "Reach us at desk@example.org today") for n in range(30)]
    assert discoveries(spark, [*rows, (99, "Reach us at hall-b12 today")]) == set()


def test_redaction_masks_each_span_once_and_preserves_other_text(spark):
    expected_redactions = {
        "\ufeff😀 a@example.org,\ufeff 10.0.0.1": "\ufeff😀 [REDACTED],\ufeff [REDACTED]",
        "+4222222222222\ufeff is both kinds": "[REDACTED]\ufeff is both kinds",
    }
    rows = [*enumerate(expected_redactions, 70), *make_edge_case_rows()]
    docs_df = documents(spark, [*rows, *CALLS])
    redacted_df = redact(docs_df)
    assert_preserves_columns(redacted_df, docs_df)
    row_counts = count_row_occurrences(redacted_df, "doc_id", "text")
    assert row_counts.total() == len(rows) + len(CALLS)
    assert (
        Counter((n, expected_redactions.get(text, text)) for n, text in rows)
        <= row_counts
    )
    assert (
        50,
        f"{make_sentence(0, 5)} Call me on [REDACTED] after supper.",
    ) in row_counts
    assert redacted_df.filter("n_chars != length(text)").isEmpty()


def test_empty_input_produces_no_spans(spark):
    assert find_personal_data(documents(spark, [])).count() == 0


def test_corpus_report_lists_seed_spans_first(spark, small, sample):
    report = {row.doc_id: row for row in personal_data_spans(spark, small).collect()}
    assert len(report) == len(sample)
    for doc_id, text in sample:
        row, seeds = report[doc_id], reference_seed_matches(text)
        serialized_seeds = ",".join(":".join(map(str, span)) for span in seeds)
        assert row.base_sha256 == hashlib.sha256(serialized_seeds.encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in seeds) for kind in REFERENCE_PII_PATTERNS
        )
        assert row.spans.startswith(serialized_seeds)
        assert not row.spans or re.search("[0-9@]", text)
