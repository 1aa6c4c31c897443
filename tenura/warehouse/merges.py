"""Upsert into and read from the dimension and fact tables.

Plain files cannot enforce key constraints, so each merge validates its output before committing
and rejects the whole load if any row violates a constraint.
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tenura.errors import KeyViolationError
from tenura.functions.expressions import (
    with_expressions,
    case_when,
    literal,
    to_aliased_columns,
)
from tenura.operators.checks import unique_key_violations
from tenura.operators.concurrency import map_concurrently, run_concurrently
from tenura.operators.joins import look_up
from tenura.operators.merging import (
    absent_from,
    conform_to_schema,
    next_surrogate_keys,
    update,
    upsert_unchecked,
)
from tenura.sources.schemas import to_ddl
from tenura.sources.store import Store
from tenura.warehouse.run_log import RunLog
from tenura.warehouse.schema import AUDIT_COLUMNS, DIM_CUSTOMER, Dimension, Fact

NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"
UNKNOWN_REFERENCE = "unknown_reference"

# Maximum on-disk size for broadcasting a lookup dimension.
BROADCAST_FILE_BYTES = 4 << 20


def to_date_key(day: date) -> int:
    """Convert a date to its YYYYMMDD key in the date dimension."""
    return day.year * 10_000 + day.month * 100 + day.day


def require_unique(df: DataFrame, table_name: str, *unique_keys: Sequence[str]) -> None:
    """Raise `KeyViolationError` for the first key with null or duplicate values."""
    for violations in map_concurrently(
        unique_keys, lambda keys: unique_key_violations(df, keys).first()
    ):
        if violations.null_rows:
            raise KeyViolationError(table_name, NULL_KEY, violations.null_rows)
        if violations.violating_rows:
            raise KeyViolationError(table_name, REPEATED_KEY, violations.violating_rows)


def merge_dimension(store: Store, dimension: Dimension, df: DataFrame) -> DataFrame:
    """Upsert rows on the natural key and return the dimension with each row's `merge_action`.

    Matched rows take the incoming values, including nulls, and keep their surrogate key and
    `created_at`. New rows get surrogate keys above the current maximum. Rows absent from `df` are kept.
    Raises `KeyViolationError` if a natural or surrogate key is null or duplicated in new or existing rows.
    """
    table = store.table(dimension.name)
    now = literal(datetime.now(UTC))
    existing_df = table.read_or_empty(to_ddl(dimension.columns))
    max_key = (
        existing_df.agg(*to_aliased_columns(key=f"max({dimension.surrogate_key})"))
        .first()
        .key
        or 0
    )

    incoming_df = with_expressions(df, created_at=now, updated_at=now)
    update_columns = [name for name in df.columns if name not in dimension.keys] + [
        "updated_at"
    ]
    inserts_df = with_expressions(
        absent_from(existing_df, incoming_df, dimension.keys),
        **{
            dimension.surrogate_key: next_surrogate_keys(
                dimension.keys, max_key, dimension.key_lanes
            )
        },
    )
    merged_df = update(existing_df, incoming_df, dimension.keys, update_columns).union(
        conform_to_schema(inserts_df, dict(existing_df.dtypes))
    )
    keys = (dimension.keys, [dimension.surrogate_key])
    published_df = table.replace(
        merged_df,
        check=lambda written_df: require_unique(written_df, dimension.name, *keys),
    )
    actions = [(f"created_at = {now}", "inserted"), (f"updated_at = {now}", "updated")]
    return with_expressions(published_df, merge_action=case_when(actions, "kept"))


def _is_broadcastable(store: Store, dimension: Dimension) -> bool:
    """Return whether the dimension is small enough to broadcast.

    The customer dimension is excluded: a few compressed megabytes can hold millions of rows.
    """
    return (
        dimension != DIM_CUSTOMER
        and store.table(dimension.name).stored_bytes() <= BROADCAST_FILE_BYTES
    )


def with_surrogate_key(df: DataFrame, store: Store, dimension: Dimension) -> DataFrame:
    """Replace the natural key with the dimension's surrogate key, or null if there is no match.

    If an imported dimension has duplicate natural keys, the lowest surrogate key is used to avoid join fan-out.
    """
    table = store.table(dimension.name)
    key = dimension.surrogate_key
    lookup_df = (
        table.read()
        .groupBy(*dimension.keys)
        .agg(*to_aliased_columns(**{key: f"min({key})"}))
    )
    return look_up(
        df, lookup_df, list(dimension.keys), _is_broadcastable(store, dimension)
    ).drop(*dimension.keys)


def with_attributes(
    df: DataFrame, store: Store, dimension: Dimension, *attributes: str
) -> DataFrame:
    """Add the given dimension attributes by joining on the surrogate key."""
    table = store.table(dimension.name)
    key = dimension.surrogate_key
    lookup_df = table.read().selectExpr(key, *attributes)
    return look_up(df, lookup_df, key, _is_broadcastable(store, dimension))


def read_fact(store: Store, fact: Fact, day: date) -> DataFrame:
    """Read only the given day's partition of a fact table."""
    return store.table(fact.name).read_or_empty(
        to_ddl(fact.columns), [to_date_key(day)]
    )


def find_orphan_rows(df: DataFrame, store: Store, fact: Fact) -> DataFrame:
    """Return the fact rows with a non-null foreign key that has no match in its dimension."""
    foreign_keys = {
        column: dimension.surrogate_key for column, dimension in fact.references.items()
    }
    df = df.withColumnsRenamed(foreign_keys)
    for dimension in fact.references.values():
        df = with_attributes(
            df, store, dimension, f"true AS {dimension.surrogate_key}_known"
        )
    return df.filter(
        " OR ".join(
            f"({key} IS NOT NULL AND {key}_known IS NULL)"
            for key in foreign_keys.values()
        )
    )


def _merge_partitions(
    store: Store, fact: Fact, df: DataFrame, date_keys: Iterable[int]
) -> None:
    def validate_keys(written_df: DataFrame) -> None:
        _, orphan_count = run_concurrently(
            lambda: require_unique(written_df, fact.name, fact.keys),
            lambda: find_orphan_rows(written_df, store, fact).count(),
        )
        if orphan_count:
            raise KeyViolationError(fact.name, UNKNOWN_REFERENCE, orphan_count)

    table = store.table(fact.name)
    update_columns = [
        name for name in df.columns if name not in fact.keys + fact.protected
    ]
    merged_df = upsert_unchecked(
        table.read_or_empty(to_ddl(fact.columns), date_keys),
        df,
        fact.keys,
        update_columns,
    )
    table.replace_partitions(merged_df, fact.day_key, check=validate_keys)


def merge_fact(store: Store, fact: Fact, df: DataFrame, day: date) -> None:
    """Upsert one day's rows on the fact's primary key. Other partitions are neither read nor rewritten.

    Raises `KeyViolationError` if that key is null or duplicated, or if a non-null foreign key has no match.
    """
    _merge_partitions(
        store,
        fact,
        with_expressions(df, **{fact.day_key: literal(to_date_key(day))}),
        [to_date_key(day)],
    )


def run_table_merge(store: Store, table: Dimension | Fact, df: DataFrame) -> None:
    """Upsert prepared rows into one table and log the run. Fact rows must include their date key."""
    with RunLog(store).run(f"merge_{table.name}") as counts:
        if isinstance(table, Fact):
            counts_by_day = dict(df.groupBy(table.day_key).count().collect())
            _merge_partitions(store, table, df, counts_by_day)
            input_count = sum(counts_by_day.values())
        else:
            merge_dimension(store, table, df.drop(table.surrogate_key, *AUDIT_COLUMNS))
            input_count = df.count()
        counts.rows_extracted = counts.rows_transformed = counts.rows_loaded = (
            input_count
        )
