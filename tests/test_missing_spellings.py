"""Null strings are detected without trimming every value. The edge-case strings are synthetic."""

from itertools import product

from tenura.functions import text
from tests.support import evaluate_expression


def test_regular_values_skip_trimming(spark, monkeypatch):
    original_trimmed = text.trimmed
    monkeypatch.setattr(
        text,
        "trimmed",
        lambda name: "raise_error(x)" if name == "x" else original_trimmed(name),
    )
    actual = evaluate_expression(
        spark, text.unless_missing("x"), ["TN", "20250601 ", "NULL", "NUL", None]
    )
    assert actual == ["TN", "20250601 ", None, "NUL", None]


def test_null_strings_are_detected_with_any_whitespace_padding(spark):
    paddings = ["", "\0", "~", "é", *text.UNICODE_WHITESPACE]
    values = list(
        map("".join, product(paddings, ["", "NULL", "NULLE", "NA"], paddings))
    )
    expected = [
        None if value.strip(text.UNICODE_WHITESPACE) in text.NULL_STRINGS else value
        for value in values
    ]
    assert evaluate_expression(spark, text.unless_missing("x"), values) == expected
