"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tenura.sources.literals import create_dataframe
from tenura.sources.schemas import (
    REFERENCE_TABLES,
    EXPORT_FIELDS,
    DATASET_SCHEMAS,
    to_ddl,
)


def export_frame(spark, rows: Iterable[Mapping]) -> DataFrame:
    """Create an account export DataFrame with rows numbered from 1 and missing fields set to null."""
    records = [
        (line_no, *map(row.get, EXPORT_FIELDS)) for line_no, row in enumerate(rows, 1)
    ]
    return create_dataframe(spark, records, to_ddl(DATASET_SCHEMAS["account_export"]))


def write_text_dataset(
    path: Path, fields: Iterable[str], rows: Iterable[Mapping]
) -> None:
    """Write string fields to a Parquet file, adding a 1-based `line_no` to rows that lack one."""
    schema = pa.schema(
        [("line_no", pa.int64()), *((name, pa.string()) for name in fields)]
    )
    numbered_rows = [{"line_no": line_no, **row} for line_no, row in enumerate(rows, 1)]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(numbered_rows, schema), path)


def write_delivery(
    folder: Path, export_rows: Iterable[Mapping], **entries: list[tuple]
) -> str:
    """Write the account export and the six reference tables, and return the folder path.

    `entries` maps reference table names to (code, label) pairs.
    """
    write_text_dataset(folder / "account_export.parquet", EXPORT_FIELDS, export_rows)
    for ref_table in REFERENCE_TABLES:
        fields = (ref_table.code, ref_table.label)
        rows = [
            dict(zip(fields, entry)) for entry in entries.get(ref_table.dataset, [])
        ]
        write_text_dataset(folder / f"{ref_table.dataset}.parquet", fields, rows)
    return str(folder)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key_col: str, value_col: str | None = None) -> dict:
    """Map each key to its row, or to `value_col` if given, asserting that keys are unique."""
    rows = collect_rows(df)
    by_key = {
        row[key_col]: row if value_col is None else row[value_col] for row in rows
    }
    assert len(by_key) == len(rows), f"{key_col} repeats"
    return by_key


def evaluate_expression(
    spark, expression: str, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate a SQL expression for each input value, exposed as column `x`."""
    df = create_dataframe(
        spark, enumerate(values), f"n int, x {data_type}"
    ).repartition(1)
    return [row[0] for row in df.orderBy("n").selectExpr(expression).collect()]


def run_duckdb_query(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a delivery's datasets and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that tables have the same columns and rows in any order, within float tolerance."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [(row[c] is None, row[c]) for c in columns],
        )

    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            c: (left[c], right[c]) for c in columns if not _is_close(left[c], right[c])
        }
        assert not mismatches, f"{mismatches} in {left}"


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that the DataFrame has exactly the expected rows in any order, within float tolerance."""
    unmatched = [tuple(row) for row in df.collect()]
    for row in expected:
        assert pytest.approx(row) in unmatched, f"{row} is not among {unmatched}"
        unmatched.remove(pytest.approx(row))
    assert not unmatched


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
