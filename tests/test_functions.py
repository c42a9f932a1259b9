"""Tests for cell parsers and numeric and date expressions."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from shiftgauge.functions import cells
from shiftgauge.functions.dates import utc_date, week_start
from shiftgauge.functions.numeric import (
    band,
    deterministic_sum,
    pearson,
    round_half_even,
)
from shiftgauge.operators.frames import create_small_df
from shiftgauge.schema import MISSING_MARKERS

MARCH_FIFTH = datetime.date(2026, 3, 5)
VALID_NUMBERS = {
    "+7": 7,
    "07": 7,
    "7.": 7,
    ".5": 0.5,
    "0.5": 0.5,
    "7e0": 7,
    "\t-1.5\xa0": -1.5,
    "7\n": 7,
}
INVALID_NUMBERS = [
    "1d",
    "1f",
    "1,204",
    "inf",
    "0x1F",
    "1_0",
    "４２",
    "1e12",
    "1e999",
    ".",
    " ",
    "\x017",
]


def evaluate(spark, expression: str, inputs, data_type: str = "string") -> dict:
    df = create_small_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return dict(zip(inputs, (row[0] for row in df.selectExpr(expression).collect())))


# Synthetic edge cases: valid inputs mapped to their parsed values, then inputs that parse to null.
@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (cells.parse_number, VALID_NUMBERS, INVALID_NUMBERS),
        (cells.parse_whole, VALID_NUMBERS, INVALID_NUMBERS),
        (
            cells.parse_date,
            dict.fromkeys(
                ["2026-03-05", "20260305", " 2026-03-05T23:59:59 "], MARCH_FIFTH
            ),
            [
                "2026-02-30",
                "2026-3-5",
                "2026-03-05 late",
                "2026-03-05 24:00:00",
                "0000-01-01",
            ],
        ),
        (
            cells.parse_flag,
            {"TRUE": True, " y": True, "1": True, "No": False, "0": False},
            ["t", "2", "1.0", "yes!"],
        ),
        (
            cells.parse_id,
            {"9223372036854775807": 2**63 - 1, " 7.0 ": 7, "-1": -1},
            ["7.5", "9223372036854775808", "seven"],
        ),
        (
            cells.parse_text,
            {" N/A": "N/A", "\N{EM SPACE}a  b\r\n": "a  b"},
            [" \t\xa0"],
        ),
    ],
)
def test_cell_parsers(spark, parse, readable, unreadable):
    expected = readable | dict.fromkeys([None, "", *MISSING_MARKERS, *unreadable])
    assert evaluate(spark, parse("x"), expected) == expected


def test_ties_round_to_even_despite_floating_point_error(spark):
    expected = {
        0.125: 0.12,
        0.135: 0.14,
        2.675: 2.68,
        0.1250000005: 0.12,
        0.125000002: 0.13,
    }
    expected |= {-value: -rounded for value, rounded in expected.items()}
    assert (
        evaluate(spark, round_half_even("x", 2, 1e-9), expected, "double") == expected
    )


def test_rounding_never_returns_negative_zero(spark):
    rounded = evaluate(spark, round_half_even("x", 2), [-0.001], "double")[-0.001]
    assert math.copysign(1, rounded) == 1


def test_band_lower_bound_is_inclusive(spark):
    expected = {0.0: "a", 34.99: "a", 35.0: "b", 64.99: "b", 65.0: "c", None: None}
    assert evaluate(spark, band("x", "abc", [35, 65]), expected, "double") == expected


def test_deterministic_sum_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    values = [rng.uniform(-1, 1) for _ in range(500)]
    df = create_small_df(spark, [(value,) for value in values], "x double")
    sums = {
        df.repartition(n).selectExpr(deterministic_sum("x")).first()[0]
        for n in (1, 3, 7)
    }
    assert len(sums) == 1
    assert sums.pop() == pytest.approx(math.fsum(values), abs=1e-12)


def test_correlation_with_a_constant_is_null(spark):
    assert spark.range(5).selectExpr(pearson("id", "0.1D")).first()[0] is None


def test_date_functions_ignore_session_time_zone(spark):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    sunday = utc_date("TIMESTAMP '2026-03-08 23:59:59Z'")
    result = non_utc_session.sql(f"SELECT {sunday}, {week_start(sunday)}").first()
    assert tuple(result) == (datetime.date(2026, 3, 8), datetime.date(2026, 3, 2))
