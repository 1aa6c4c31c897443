"""Tests that warehouse merges preserve keys and history, and that loads are idempotent and resumable."""

from dataclasses import replace
from datetime import date

import pytest

from tenura import Settings
from tenura.errors import KeyViolationError, MissingInputError
from tenura.functions.expressions import with_expressions
from tenura.plans.labels import CodeBook
from tenura.sources.literals import create_dataframe
from tenura.warehouse import dimensions
from tenura.warehouse.customer_feed import normalize_feed
from tenura.warehouse.merges import merge_dimension, merge_fact, with_surrogate_key
from tenura.warehouse.schema import (
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_DATE,
    DIMENSIONS,
    FACT_SCORING,
)
from tests.support import collect_by_key

AS_OF = Settings().as_of


@pytest.fixture
def keyed_store(spark, store):
    """Seed each dimension with surrogate keys 1 and 2 (20260101 and 20260102 for the date dimension)."""
    for dimension in DIMENSIONS:
        first_key = 20260101 if dimension is DIM_DATE else 1
        store.table(dimension.name).replace(
            spark.range(first_key, first_key + 2, 1, 1).toDF(dimension.surrogate_key)
        )
    return store


def test_dimension_merge_preserves_surrogate_keys_and_created_at(spark, store):
    def merge(*rows):
        source_df = create_dataframe(spark, rows, "branch_code string, zone string")
        return collect_by_key(
            merge_dimension(store, DIM_BRANCH, source_df), "branch_code"
        )

    before = merge(("5", "North"), ("7", "South"))
    after = merge(("5", None), ("1", "East"))
    actual = {
        code: (row["branch_key"], row["merge_action"]) for code, row in after.items()
    }
    assert actual == {"5": (1, "updated"), "7": (2, "kept"), "1": (3, "inserted")}
    assert after["7"] == before["7"] | {"merge_action": "kept"}
    assert (after["5"]["zone"], after["5"]["created_at"]) == (
        None,
        before["5"]["created_at"],
    )
    assert after["5"]["updated_at"] > before["5"]["updated_at"]


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_duplicate_natural_key_does_not_cause_join_fan_out(
    spark, store, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("tenura.warehouse.merges.BROADCAST_FILE_BYTES", broadcast_limit)
    dimension_df = create_dataframe(
        spark, [(8, "a"), (3, "a")], "customer_key long, customer_id string"
    )
    store.table(DIM_CUSTOMER.name).replace(dimension_df)
    df = create_dataframe(spark, [(1, "a"), (2, "b")], "n int, customer_id string")
    assert collect_by_key(
        with_surrogate_key(df, store, DIM_CUSTOMER), "n", "customer_key"
    ) == {1: 3, 2: None}


@pytest.mark.parametrize(
    ("stored", "delivered", "rule", "rows"),
    [
        ([(1, "a")], ["a", "a", "b", "b", "b"], "repeated_key", 3),
        ([(1, "a")], ["b", "b", None], "null_key", 1),
        ([(1, "a"), (2, "a")], ["b"], "repeated_key", 1),
        ([(1, "a"), (1, "b")], [], "repeated_key", 1),
    ],
)
def test_key_violation_raises_and_leaves_dimension_unchanged(
    spark, store, stored, delivered, rule, rows
):
    table = store.table(DIM_BRANCH.name)
    dimension_df = create_dataframe(
        spark, stored, "branch_key long, branch_code string"
    )
    table.replace(
        with_expressions(dimension_df, created_at="now()", updated_at="now()")
    )
    with pytest.raises(
        KeyViolationError, match=f"dim_branch refuses the load: {rule} in {rows} rows"
    ):
        merge_dimension(
            store,
            DIM_BRANCH,
            create_dataframe(spark, zip(delivered), "branch_code string"),
        )
    assert table.version() == 1


def test_fact_merge_preserves_other_dates_and_protected_columns(
    spark, store, keyed_store
):
    def merge(day, *rows):
        schema = "customer_key long, model_key long, churn_probability double, top_risk_factor string"
        merge_fact(
            store,
            FACT_SCORING,
            create_dataframe(spark, rows, schema),
            date(2026, 1, day),
        )

    merge(1, (1, 1, 0.1, "age"))
    merge(2, (1, 1, 0.2, "age"), (2, 1, 0.3, None))
    merge(2, (1, 1, 0.9, None), (1, 2, 0.4, None))
    fact_df = store.table(FACT_SCORING.name).read()
    assert sorted(
        fact_df.select(
            *FACT_SCORING.keys, "churn_probability", "top_risk_factor"
        ).collect()
    ) == [
        (1, 20260101, 1, 0.1, "age"),
        (1, 20260102, 1, 0.9, "age"),
        (1, 20260102, 2, 0.4, None),
        (2, 20260102, 1, 0.3, None),
    ]


def test_calendar_has_one_row_per_date(spark, store):
    null_dates_df = with_expressions(
        spark.range(1), **dict.fromkeys(dimensions.STANDARD_DATES, "date(NULL)")
    )
    dimensions.initialize_calendar(store, date(2024, 2, 29))
    for _ in range(2):
        calendar_df = dimensions.extend_calendar(
            store, null_dates_df, date(2024, 2, 29)
        )
    days = collect_by_key(calendar_df, "full_date", "day_name")
    assert (min(days), max(days)) == (date(2000, 1, 1), date(2026, 2, 28))
    assert len(days) == (max(days) - min(days)).days + 1
    assert days[date(2024, 2, 29)] == "Thursday"


def test_normalize_feed_uses_first_matching_column_alias(spark):
    feed_df = create_dataframe(
        spark, [(1, " 7.0", "9", "4")], "line_no long, a string, b string, c string"
    )
    row = normalize_feed(
        feed_df.toDF("line_no", "ID Customer", "Income", "Estimated-Salary")
    ).first()
    assert (row.customer_id, row.salary, row.age) == ("7", 4.0, None)
    with pytest.raises(MissingInputError, match="customer_id"):
        normalize_feed(feed_df)
