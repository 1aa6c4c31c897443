"""Per-key row selection and aggregation.

All operators reduce rows on the map side, so even a heavily skewed key contributes only a few
rows per task to the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenura.functions.expressions import (
    with_expressions,
    literal,
    to_aliased_columns,
    constant_at,
)
from tenura.functions.numbers import zero_if_null


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    kept: Sequence[str],
    agg_function: str,
) -> DataFrame:
    row_expr = f"{agg_function}(struct({', '.join(kept)}), struct({', '.join(order)}))"
    return (
        df.groupBy(*keys)
        .agg(*to_aliased_columns(chosen=row_expr))
        .select(*keys, "chosen.*")
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], kept: Sequence[str]
) -> DataFrame:
    """Return the `kept` columns of the first row per key, sorted by the `order` expressions."""
    return _select_row_per_key(df, keys, order, kept, "min_by")


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], kept: Sequence[str]
) -> DataFrame:
    """Return the `kept` columns of the last row per key, sorted by the `order` expressions."""
    return _select_row_per_key(df, keys, order, kept, "max_by")


def first_non_null(value: str, position: str) -> str:
    """Return an aggregate expression for the non-null value with the smallest position."""
    return f"min_by({value}, if({value} IS NULL, NULL, {position}))"


def count_distinct_codes(column: str) -> str:
    """Return an aggregate expression for the exact non-null distinct count of a low-cardinality column.

    Multiple `count(DISTINCT ...)` aggregates would replicate every row once each and shuffle twice.
    """
    return f"bigint(size(collect_set({column})))"


def most_frequent(value: str, occurrences: str, condition: str = "true") -> str:
    """Return an aggregate expression for the non-null mode of pre-counted values, smallest on ties."""
    sort_key = f"struct(-{occurrences}, {value})"
    return f"min_by({value}, if({value} IS NOT NULL AND {condition}, {sort_key}, NULL))"


def row_number(order: str, partition_by: Sequence[str] = ()) -> str:
    """Return a row number expression. For reports only; use `ordering.add_row_numbers` on full tables."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_by)} " if partition_by else ""
    )
    return f"row_number() OVER ({partition_clause}ORDER BY {order})"


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: str, limit: int, rank_column: str
) -> DataFrame:
    """Return the first `limit` rows per key, numbered in `rank_column`.

    For limits up to 1,000, Spark applies the limit in each task before the shuffle.
    """
    return with_expressions(df, **{rank_column: row_number(order, keys)}).filter(
        f"{rank_column} <= {limit}"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count `occurrences` per `column_name` and `value`, including nulls, in a single shuffle.

    Each row counts `weight` times.
    """
    stack_args = ", ".join(f"{index}, {name}" for index, name in enumerate(columns))
    stacked_df = df.selectExpr(
        *keys,
        f"{weight} AS n",
        f"stack({len(columns)}, {stack_args}) AS (place, value)",
    )
    counts_df = stacked_df.groupBy(*keys, "place", "value").agg(
        *to_aliased_columns(occurrences=zero_if_null("sum(n)"))
    )
    return counts_df.selectExpr(
        *keys, f"{constant_at(columns, 'place')} AS column_name", "value", "occurrences"
    )


def compute_modes(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute each column's mode (`main_<name>`) and distinct count (`distinct_<name>`) per key.

    Intended for low-cardinality columns. Multiple columns are pre-aggregated to one row per key and
    value combination, and are unpivoted only after the last shuffle.
    """
    aggregates = {}
    for name in columns:
        column_filter = f"column_name = {literal(name)}"
        aggregates[f"main_{name}"] = most_frequent(
            "value", "occurrences", column_filter
        )
        aggregates[f"distinct_{name}"] = (
            f"count_if({column_filter} AND value IS NOT NULL)"
        )
    if len(columns) == 1:
        counts_df = value_counts(df, columns, [key])
    else:
        combinations_df = df.groupBy(key, *columns).agg(
            *to_aliased_columns(alike="count(*)")
        )
        counts_df = value_counts(
            combinations_df.repartition(key), columns, [key], "alike"
        )
    return counts_df.groupBy(key).agg(*to_aliased_columns(**aggregates))
