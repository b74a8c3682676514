"""Tests for strict coercion of strings to numbers and timestamps."""

import re
from datetime import datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.functions.coercion import to_integer, to_number, to_time
from tests import support
from tests.support import evaluate

NUMERALS = st.from_regex(
    r" ?[+-]?[0189]{0,21}\.?[005]{0,21}([eE][+-]?[0-2]?\d)? ?",
    fullmatch=True,
    alphabet="0123456789+-.eE ",
)


def parse_exact_number(text):
    is_numeric = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
    return Fraction(text) if is_numeric else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_integer_parses_only_exact_integers(spark, ansi):
    valid = {
        "80": 80,
        " 080 ": 80,
        "80.0": 80,
        "+8e1": 80,
        "-0.0e99": 0,
        "9007199254740993": 2**53 + 1,
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808.00": -(2**63),
        "80." + "0" * 60: 80,
    }
    invalid = [
        "80.5",
        "abc",
        "",
        None,
        "9223372036854775808",
        "80." + "0" * 60 + "1",
        "\t5",
        "٥",
    ]
    extreme_exponents = ["1e-999999999", "1e2147483647", "1e99999999999"]
    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, to_integer, valid) == list(valid.values())
        assert set(evaluate(spark, to_integer, invalid + extreme_exponents)) == {None}


def test_to_integer_returns_null_on_overflow(spark):
    inputs = ["2147483647", "2147483648", "2147483648.0"]
    assert evaluate(spark, lambda expr: to_integer(expr, "int"), inputs) == [
        2**31 - 1,
        None,
        None,
    ]


def test_to_number_parses_only_valid_numbers(spark):
    assert evaluate(spark, to_number, ["80", " 80.5 ", ".5", "-1e19"]) == [
        80,
        80.5,
        0.5,
        -1e19,
    ]
    invalid = [
        "80d",
        "NaN",
        "inf",
        "1e20",
        "1" + "0" * 20,
        "40,5",
        "0x10",
        "",
        "5\n",
        None,
    ]
    assert set(evaluate(spark, to_number, invalid)) == {None}


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(NUMERALS, min_size=20, max_size=60))
def test_numeric_coercion_matches_exact_arithmetic(spark, inputs):
    values = [parse_exact_number(text) for text in inputs]
    assert evaluate(spark, to_integer, inputs) == [
        (
            int(v)
            if v is not None and v.denominator == 1 and -(2**63) <= v < 2**63
            else None
        )
        for v in values
    ]
    assert evaluate(spark, to_number, inputs) == [
        float(v) if v is not None and abs(v) < 10**20 else None for v in values
    ]


def test_to_time_parses_only_valid_timestamps(spark):
    valid = {
        "2023-01-01": datetime(2023, 1, 1),
        "2023-01-02T10:00:00+02:00": datetime(2023, 1, 2, 8),
        " 2023-12-31 23:45:00.5-00:30 ": datetime(2024, 1, 1, 0, 15, 0, 500_000),
        "2023-03-12T02:30:00.1234567Z": datetime(2023, 3, 12, 2, 30, 0, 123_456),
        "2400-02-29": datetime(2400, 2, 29),
    }
    invalid_dates = [
        "2023-02-30",
        "10:00:00",
        "2023",
        "2023-1-1",
        "15.02.2015",
        "0000-01-01",
        "",
        None,
    ]
    invalid_times = [
        "2023-01-01T24:00:00",
        "2023-01-01T10:00",
        "2023-01-01T10:00:00+99:00",
    ]
    assert evaluate(spark, to_time, valid) == list(valid.values())
    assert set(evaluate(spark, to_time, invalid_dates + invalid_times)) == {None}
