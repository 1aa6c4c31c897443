"""Helpers for building Spark SQL expressions and applying them to DataFrames."""

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Scalar = str | bool | int | float | date | None
Expressions = Mapping[str, str]


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, never decimals."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).lower()
        case float():
            return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
        case datetime():
            return f"TIMESTAMP'{value.isoformat()}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case str():
            # Escape braces to prevent Spark's `${...}` variable substitution inside the string.
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
                + "'"
            )
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def double(value: float | None) -> str:
    """Format a value as a double literal, using a typed null for None."""
    return "double(NULL)" if value is None else literal(float(value))


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Build an IN predicate, which evaluates to null for a null value."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def is_true(condition: str) -> str:
    """Build a predicate that treats a null condition as false."""
    return f"coalesce({condition}, false)"


def flag(condition: str) -> str:
    """Build an indicator that is 1 if the condition is true and 0 otherwise."""
    return f"if({condition}, 1, 0)"


def if_else(condition: str, true_value: Scalar, false_value: Scalar) -> str:
    """Build an IF expression over two constants. A null condition yields `false_value`."""
    return f"if({condition}, {literal(true_value)}, {literal(false_value)})"


def case_when(branches: Iterable[tuple[str, Scalar]], default: Scalar = None) -> str:
    """Build a CASE WHEN expression from (condition, constant) pairs, evaluated in order."""
    cases = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in branches
    )
    return f"CASE {cases} ELSE {literal(default)} END" if cases else literal(default)


def constant_at(constants: Iterable[Scalar], index: str) -> str:
    """Look up a constant by zero-based index, so rows can be grouped by index and labelled afterwards."""
    return f"array({', '.join(map(literal, constants))})[{index}]"


def array_of_structs(rows: Iterable[Expressions]) -> str:
    """Build an array with one struct per mapping of field names to expressions."""
    structs = (
        ", ".join(f"{literal(name)}, {value}" for name, value in row.items())
        for row in rows
    )
    return f"array({', '.join(f'named_struct({fields})' for fields in structs)})"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for `select` or `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_expressions(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection, evaluating every expression against the input columns."""
    if not expressions:
        return df
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
