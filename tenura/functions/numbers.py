"""SQL expressions for numeric parsing and safe arithmetic."""

from collections.abc import Sequence

# A decimal in ASCII digits with optional sign, decimal point and exponent.
DECIMAL_PATTERN = "^[+-]?([0-9]++([.][0-9]*+)?|[.][0-9]++)([eE][+-]?[0-9]++)?$"


def is_finite(number: str) -> str:
    """Check that the number is neither infinite nor NaN, which Spark orders above infinity."""
    return f"(abs({number}) < double('inf'))"


def read_number(text: str) -> str:
    """Parse trimmed text as a finite double, or null if invalid. A plain cast would accept `950d` and `NaN`.

    Adding zero normalises `-0` to 0, so that equal numbers are bitwise identical.
    """
    number = f"try_cast({text} AS DOUBLE)"
    return f"if({text} RLIKE '{DECIMAL_PATTERN}' AND {is_finite(number)}, {number} + 0, NULL)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide the numerator by the denominator, returning null on division by zero."""
    return f"try_divide({numerator}, {denominator})"


def percent(numerator: str, denominator: str) -> str:
    """Compute the ratio as a percentage, returning null on division by zero."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def zero_if_null(number: str) -> str:
    """Replace null with 0."""
    return f"coalesce({number}, 0)"


def total(terms: Sequence[str]) -> str:
    """Sum one or more terms as a balanced tree, so that thousands of terms do not overflow the stack."""
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})" if mid else terms[0]
