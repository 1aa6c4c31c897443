"""Updates, upserts and surrogate keys for tables stored as plain files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tenura.functions.expressions import with_expressions
from tenura.operators.checks import assert_rows
from tenura.operators.joins import hint_shuffle_join


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast columns to match the schema. Missing columns and failed casts become null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
    )


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with a lazy check that fails any action on a null or duplicate key."""
    keys_sql = ", ".join(keys)
    counted_df = with_expressions(
        df, key_rows=f"count(*) OVER (PARTITION BY {keys_sql})"
    )
    is_valid_key = " AND ".join(
        ["key_rows = 1", *(f"{key} IS NOT NULL" for key in keys)]
    )
    return assert_rows(
        counted_df, is_valid_key, f"null or repeated key ({keys_sql})"
    ).drop("key_rows")


def absent_from(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return source_df.join(
        hint_shuffle_join(target_df.select(*keys)), list(keys), "left_anti"
    )


def _merge_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    how: str,
) -> DataFrame:
    values_struct = (
        f"struct({', '.join(name for name in target_df.columns if name not in keys)})"
    )
    old_df = target_df.selectExpr(*keys, f"{values_struct} AS old")
    new_df = conform_to_schema(source_df, dict(target_df.dtypes)).selectExpr(
        *keys, f"{values_struct} AS new"
    )

    def build_merge_expr(name: str) -> str:
        use_source = "new IS NOT NULL" if name in update_columns else "old IS NULL"
        return (
            name
            if name in keys
            else f"if({use_source}, new.{name}, old.{name}) AS {name}"
        )

    return old_df.join(hint_shuffle_join(new_df), list(keys), how).selectExpr(
        *map(build_merge_expr, target_df.columns)
    )


def update(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Return the target rows with `update_columns` overwritten from the matching source row.

    Expects at most one source row per key. Source nulls also overwrite target values.
    """
    return _merge_rows(target_df, source_df, keys, update_columns, "left")


def upsert_unchecked(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Like `update`, but also insert unmatched source rows. Null and duplicate keys pass through."""
    return _merge_rows(target_df, source_df, keys, update_columns, "full")


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Like `upsert_unchecked`, but any action fails if a source key is null or duplicated."""
    return upsert_unchecked(
        target_df, assert_unique_keys(source_df, keys), keys, update_columns
    )


def next_surrogate_keys(
    natural_key: Sequence[str], max_existing_key: int, num_buckets: int
) -> str:
    """Return a window expression that gives each row a unique surrogate key above `max_existing_key`.

    Rows are hashed into buckets with independent, interleaved sequences. Keys are therefore
    deterministic across task retries, and each task numbers only its own buckets.
    """
    keys_sql = ", ".join(natural_key)
    bucket = f"pmod(xxhash64({keys_sql}), {num_buckets})"
    row_number = (
        f"bigint(row_number() OVER (PARTITION BY {bucket} ORDER BY {keys_sql}))"
    )
    return f"({max_existing_key}L + 1 + ({row_number} - 1) * {num_buckets} + {bucket})"
