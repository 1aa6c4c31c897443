"""Edge-case tests for scalar SQL expressions."""

import math
import sys
from datetime import UTC, date, datetime

import pytest

from tenura.functions.banding import Bands
from tenura.functions.dates import (
    date_key,
    read_date,
    to_utc_wall_clock,
    normalise_century,
)
from tenura.functions.expressions import literal
from tenura.functions.numbers import percent, read_number, total
from tenura.functions.text import (
    UNICODE_WHITESPACE,
    trimmed,
    unless_missing,
    without_point_zero,
)
from tenura.scoring.risk import RISK_LEVELS, RISK_TIERS
from tests.support import evaluate_expression


def assert_expression_results(spark, expression, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected, data_type)))
        == expected
    )


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "a\\b\\",
        "${env:HOME}",
        "50%_",
        "\n",
        "é",
        0.1,
        1e-320,
        -math.inf,
        2**40,
    ]
    values += [True, None, date(1, 1, 1)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()}
    assert set(UNICODE_WHITESPACE) == spaces - separators


def test_trim_removes_only_surrounding_unicode_whitespace(spark):
    zero_width = chr(0x200B) + "a"
    padded = {f"{space}a b{space}": "a b" for space in UNICODE_WHITESPACE}
    assert_expression_results(
        spark, trimmed("x"), padded | {" à ": "à", zero_width: zero_width, None: None}
    )


def test_null_strings_are_converted_to_null(spark):
    unchanged = {text: text for text in ("NA", "null", " a ", "NULL NULL")}
    assert_expression_results(
        spark,
        unless_missing("x"),
        unchanged | dict.fromkeys(["", " \t", "NULL", "\xa0NULL ", None]),
    )


def test_one_trailing_point_zero_is_dropped(spark):
    expected = {
        "13.0": "13",
        "13.0.0": "13.0",
        "13.00": "13.00",
        "130": "130",
        ".0": None,
    }
    assert_expression_results(spark, without_point_zero("x"), expected)


def test_dates_must_be_valid_ascii_yyyymmdd(spark):
    valid = {
        "20240229": date(2024, 2, 29),
        "00010101": date(1, 1, 1),
        "15821010": date(1582, 10, 10),
    }
    invalid = [
        "20230229",
        "20251340",
        "00000101",
        "2024015",
        "20240105.0",
        "-19000000",
        "٢٠٢٤٠١٠٥",
    ]
    assert_expression_results(spark, read_date("x"), valid | dict.fromkeys(invalid))


def test_seven_character_dates_are_normalised_to_the_2000s(spark):
    expected = {
        "1251227": date(2025, 12, 27),
        "0991227": date(2099, 12, 27),
        "251227": None,
    }
    assert_expression_results(spark, read_date(normalise_century("x")), expected)


def test_numbers_must_be_finite_ascii_decimals(spark):
    valid = {"+720": 720.0, ".5": 0.5, "5.": 5.0, "1.5E3": 1500.0, "-1e-2": -0.01}
    invalid = [
        "1250,500",
        "950d",
        "NaN",
        "inf",
        "1e999",
        ".",
        "1e",
        "0x10",
        "1 000",
        "٣",
    ]
    assert_expression_results(spark, read_number("x"), valid | dict.fromkeys(invalid))


def test_division_by_zero_returns_null(spark):
    assert_expression_results(spark, percent("1", "x"), {0: None, 4: 25.0}, "int")


def test_total_handles_thousands_of_terms(spark):
    assert evaluate_expression(spark, total(["x"] * 3000), [2], "int") == [6000]


def test_date_keys_use_utc_regardless_of_session_timezone(spark):
    expected = {
        datetime(2026, 2, 10, tzinfo=UTC): 20260210,
        datetime(2026, 2, 9, 23, 59, 59, 999_999, tzinfo=UTC): 20260209,
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC): 19691231,
    }
    assert_expression_results(
        spark, date_key(to_utc_wall_clock("x")), expected, "timestamp"
    )


def test_risk_levels_include_lower_bound_and_tiers_include_upper_bound(spark):
    assert_expression_results(
        spark,
        RISK_LEVELS.label("x"),
        {0.3: "MEDIUM", 0.5: "HIGH", None: None},
        "double",
    )
    assert_expression_results(
        spark, RISK_TIERS.label("x"), {0.3: "LOW", 0.5: "MEDIUM", 0.7: "HIGH"}, "double"
    )


def test_out_of_range_values_have_null_band(spark):
    closed = Bands(("a", "b"), (5,), at_least=0, at_most=9)
    assert_expression_results(
        spark, closed.label("x"), {-0.1: None, 0.0: "a", 9.0: "b", 9.1: None}, "double"
    )
    half_open = Bands(("a", "b"), (5,), above=0)
    assert_expression_results(
        spark,
        half_open.label("x"),
        {0.0: None, math.inf: "b", math.nan: None},
        "double",
    )


def test_band_between_equal_edges_is_empty(spark):
    assert_expression_results(
        spark, Bands(("a", "b", "c"), (1, 1)).label("x"), {1.0: "a", 1.5: "c"}, "double"
    )


@pytest.mark.parametrize(
    ("labels", "edges"), [(("a",), (1,)), (("a", "b", "c"), (2, 1))]
)
def test_inconsistent_bands_are_rejected(labels, edges):
    with pytest.raises(ValueError):
        Bands(labels, edges)
