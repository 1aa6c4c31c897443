"""Text cleaning, column name normalisation and deduplication for source tables."""

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.expressions import with_expressions, literal, to_aliased_columns
from tenura.functions.text import (
    NULL_STRINGS,
    trimmed,
    unless_missing,
    null_if_in,
    without_point_zero,
)

ColumnRule = Callable[[str], str]

# Processing WIDE columns brings a generated method close to the JIT size limit. One method fits the
# cleaning code for COLUMNS_PER_METHOD columns; see `break_codegen`.
WIDE, COLUMNS_PER_METHOD = 11, 17
# Control characters used as the field delimiter and null sentinel in a packed record.
CELL_BREAK = literal("\x1f")
NO_VALUE = literal("\x1e")


def break_codegen(df: DataFrame) -> DataFrame:
    """Make Spark generate downstream code in a separate method, leaving the rows unchanged.

    Chained projections are fused into one method, which the JVM does not JIT-compile above 8,000 bytes.
    Wide rows then take over twice as long. A one-column unpivot splits the method at no per-row cost.
    It also prevents shuffle reuse between two uses of a DataFrame, so use it only for wide rows.
    """
    return df.unpivot(["*"], [F.lit(0)], "break_name", "break_value").drop(
        "break_name", "break_value"
    )


def map_columns(df: DataFrame, columns: Iterable[str], rule: ColumnRule) -> DataFrame:
    """Replace each given column with the SQL expression that `rule` builds for it."""
    return with_expressions(df, **{name: rule(name) for name in columns})


def _map_in_batches(
    df: DataFrame, columns: Sequence[str], *rules: ColumnRule, bulk: int = 1
) -> DataFrame:
    """Apply rules in column batches. `bulk` is their generated code size relative to `clean_text`."""
    batch_size = math.ceil(COLUMNS_PER_METHOD / bulk)
    for start in range(0, len(columns), batch_size):
        batch = columns[start : start + batch_size]
        for rule in rules:
            df = map_columns(df, batch, rule)
        if bulk * len(batch) >= WIDE:
            df = break_codegen(df)
    return df


def nullify_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing-value placeholders with null, leaving other values unchanged."""
    return _map_in_batches(df, columns, unless_missing, bulk=2)


def clean_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim the given columns and replace missing-value placeholders with null, preserving case."""
    return _map_in_batches(
        df, columns, trimmed, lambda name: null_if_in(name, NULL_STRINGS)
    )


def normalise_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clean the given identifier columns and strip any trailing `.0`."""
    return map_columns(clean_text(df, columns), columns, without_point_zero)


def complete_rows(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column, without triggering predicate pushdown.

    Use this for expensive columns, which a pushed-down filter would recompute for every reference.
    """
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    return df.selectExpr(
        "*", f"explode(if({all_not_null}, array(true), NULL)) AS complete"
    ).drop("complete")


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names, replacing spaces, hyphens and slashes with underscores."""
    return df.toDF(*(re.sub("[ /-]", "_", name.strip().lower()) for name in df.columns))


def resolve_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add each target column as a string from its first existing alias, or null if none exists."""
    existing_columns = set(df.columns)
    sources = {
        name: next((alias for alias in candidates if alias in existing_columns), "NULL")
        for name, candidates in aliases.items()
    }
    return with_expressions(
        df, **{name: f"string({source})" for name, source in sources.items()}
    )


def record_digest(fields: Sequence[str]) -> str:
    """Return a SQL expression for the record's fixed-size, 32-byte SHA-256 digest."""
    return f"unhex(sha2(to_json(array({', '.join(f'string({name})' for name in fields)})), 256))"


def _pack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Concatenate string columns into `packed`, which takes less than half their space.

    Records that would not round-trip exactly fall back to the array column `loose`.
    """
    concatenated_df = with_expressions(
        with_expressions(df, loose=f"array({', '.join(columns)})"),
        packed=f"array_join(loose, {CELL_BREAK}, {NO_VALUE})",
        glued="array_join(loose, '')",
    )
    has_reserved_chars = f"contains(glued, {CELL_BREAK}) OR contains(glued, {NO_VALUE})"
    flagged_df = with_expressions(
        concatenated_df, plain=f"is_valid_utf8(packed) AND NOT ({has_reserved_chars})"
    )
    return with_expressions(
        flagged_df, packed="if(plain, packed, NULL)", loose="if(plain, NULL, loose)"
    )


def _unpack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Restore nulls per column, since Spark has no codegen for higher-order array functions.
    split_df = with_expressions(
        df,
        loose=f"coalesce(loose, split(packed, {CELL_BREAK}))",
        null_mark=f"if(loose IS NULL, {NO_VALUE}, NULL)",
    )
    column_exprs = {name: f"get(loose, {index})" for index, name in enumerate(columns)}
    unpacked_df = break_codegen(
        with_expressions(split_df, **column_exprs).drop("packed", "loose")
    )
    restored_df = map_columns(
        unpacked_df, columns, lambda name: f"if({name} = null_mark, NULL, {name})"
    )
    return break_codegen(restored_df.drop("null_mark"))


def deduplicate_records(
    df: DataFrame,
    fields: Sequence[str],
    position_column: str,
    kept: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per distinct record, with its first position and its row count as `copies`.

    If `kept` selects a subset of fields, the rest are shuffled as a digest. For wide records, the
    retained string columns are packed into one to reduce task memory and shuffle size.
    """
    keys = list(fields if kept is None else kept)
    dropped_columns = [name for name in fields if name not in keys]
    digest = (
        to_aliased_columns(digest=record_digest(dropped_columns))
        if dropped_columns
        else []
    )
    aggregates = to_aliased_columns(
        **{position_column: f"min({position_column})"}, copies="count(*)"
    )
    string_columns = [
        name for name, dtype in df.dtypes if name in keys and dtype == "string"
    ]
    if len(string_columns) < WIDE:
        return df.groupBy(*keys, *digest).agg(*aggregates).drop("digest")
    non_string_columns = [name for name in keys if name not in string_columns]
    deduplicated_df = (
        _pack_columns(df, string_columns)
        .groupBy("packed", "loose", *non_string_columns, *digest)
        .agg(*aggregates)
    )
    return _unpack_columns(deduplicated_df, string_columns).select(
        *keys, position_column, "copies"
    )
