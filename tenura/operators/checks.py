"""Data quality checks: column and row assertions, and key constraint violation counts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tenura.errors import DataCheckError, MissingInputError
from tenura.functions.expressions import with_expressions, literal, to_aliased_columns
from tenura.functions.numbers import zero_if_null


def require_names(present: Iterable[str], required: Iterable[str], source: str) -> None:
    """Raise `MissingInputError` if any required column names are missing, listing all of them."""
    available = set(present)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingInputError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Fail fast if the DataFrame is missing required columns."""
    require_names(df.columns, required, source)


def forbid_columns(df: DataFrame, forbidden: Iterable[str], source: str) -> None:
    """Raise `DataCheckError` if the DataFrame has any forbidden column (case-insensitive)."""
    forbidden_lower = {name.lower() for name in forbidden}
    matches = [name for name in df.columns if name.lower() in forbidden_lower]
    if matches:
        raise DataCheckError(f"{source} has forbidden columns: {', '.join(matches)}")


def assert_rows(df: DataFrame, condition: str, message: str) -> DataFrame:
    """Return the same rows with a lazy assertion that fails any action if a row violates the condition."""
    return df.filter(f"assert_true({condition}, {literal(message)}) IS NULL")


def validate_and_count_classes(
    df: DataFrame, key: str, label: str, source: str
) -> dict[int, int]:
    """Return row counts per label after checking that keys are non-null and unique and labels are 0 or 1."""
    require_columns(df, [key, label], source)
    counts = df.agg(
        *to_aliased_columns(
            rows="count(*)",
            filled=f"count({key})",
            distinct=f"count(DISTINCT {key})",
            negatives=f"count_if({label} = 0)",
            positives=f"count_if({label} = 1)",
        )
    ).first()
    violations = {
        f"null {key}": counts.rows - counts.filled,
        f"repeated {key}": counts.filled - counts.distinct,
        f"{label} other than 0 and 1": counts.rows
        - counts.negatives
        - counts.positives,
    }
    failed_checks = [
        f"{check} ({row_count} rows)"
        for check, row_count in violations.items()
        if row_count
    ]
    if failed_checks:
        raise DataCheckError(f"{source} has {', '.join(failed_checks)}")
    return {0: counts.negatives, 1: counts.positives}


def _key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts_df = df.groupBy(*keys).agg(*to_aliased_columns(rows="count(*)"))
    return with_expressions(
        counts_df, complete=" AND ".join(f"{key} IS NOT NULL" for key in keys)
    )


def _summarise_violations(
    key_counts_df: DataFrame, violation_count_expr: str
) -> DataFrame:
    violations_df = with_expressions(
        key_counts_df, offending=f"if(complete, {violation_count_expr}, 0)"
    )
    return violations_df.agg(
        *to_aliased_columns(
            checked_rows=zero_if_null("sum(rows)"),
            null_rows=zero_if_null("sum(if(complete, 0, rows))"),
            violating_rows=zero_if_null("sum(offending)"),
            violating_keys="count_if(offending > 0)",
            passed="count_if(offending > 0) = 0",
        )
    )


def unique_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicates beyond the first row of each key.

    Rows with a null in any key column are counted separately.
    """
    return _summarise_violations(_key_counts(df, keys), "rows - 1")


def foreign_key_violations(df: DataFrame, parent_keys_df: DataFrame) -> DataFrame:
    """Return a one-row summary of rows with no match in `parent_keys_df`, whose columns are the join keys.

    Both sides are reduced to distinct keys before the join, so a hot key joins as a single row.
    """
    keys = parent_keys_df.columns
    lookup_df = with_expressions(parent_keys_df.distinct(), known="true")
    return _summarise_violations(
        _key_counts(df, keys).join(lookup_df, keys, "left"), "if(known, 0, rows)"
    )
