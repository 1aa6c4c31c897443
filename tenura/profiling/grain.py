"""Grain checks for source datasets: duplicate rows and customer/account cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenura.functions.expressions import (
    with_expressions,
    flag,
    literal,
    to_aliased_columns,
)
from tenura.functions.numbers import zero_if_null, ratio, total
from tenura.operators.cleaning import clean_text, deduplicate_records, nullify_missing
from tenura.operators.grouping import top_n_per_key, value_counts
from tenura.operators.summaries import cross_join_all
from tenura.sources.schemas import LINE_NO


def profile_dataset(df: DataFrame) -> DataFrame:
    """Return one row with the row, column, missing-value and duplicate counts of a raw text dataset."""
    fields = [name for name in df.columns if name != LINE_NO]
    null_count = total([flag(f"{name} IS NULL") for name in fields])
    records = with_expressions(nullify_missing(df, fields), gaps=null_count)
    deduplicated = deduplicate_records(records, fields, LINE_NO, kept=["gaps"])
    return deduplicated.agg(
        *to_aliased_columns(
            row_count=zero_if_null("sum(copies)"),
            column_count=literal(len(fields)),
            missing_cells=zero_if_null("sum(copies * gaps)"),
            duplicate_rows=zero_if_null("sum(copies - 1)"),
        )
    )


def most_frequent_keys(
    df: DataFrame, keys: Sequence[str], limit: int = 20
) -> DataFrame:
    """Return the most frequent trimmed, non-null values of each key column."""
    counts = value_counts(clean_text(df, keys), keys).filter("value IS NOT NULL")
    return top_n_per_key(
        counts, ["column_name"], "occurrences DESC, value", limit, "key_rank"
    ).selectExpr(
        "column_name AS key_column", "key_rank", "value AS key_value", "occurrences"
    )


def audit_grain(export: DataFrame) -> DataFrame:
    """Return a one-row audit of the churn label's assumptions: one owner per account, one status per owner."""
    customer_accounts = (
        clean_text(export, ["customer_no", "account_no", "account_status"])
        .groupBy("customer_no", "account_no")
        .agg(
            *to_aliased_columns(
                rows="count(*)",
                active="count_if(account_status = 'Active')",
                closed="count_if(account_status = 'Closed')",
            )
        )
    )
    # Unpivot each customer-account pair into two rows, one keyed by customer and one by account.
    entity_stats = (
        customer_accounts.selectExpr(
            "*", "stack(2, true, customer_no, false, account_no) AS (is_customer, id)"
        )
        .filter("id IS NOT NULL")
        .groupBy("is_customer", "id")
        .agg(
            *to_aliased_columns(
                rows="sum(rows)",
                links="count(customer_no, account_no)",
                mixed="sum(active) > 0 AND sum(closed) > 0",
            )
        )
    )
    account_row_count = zero_if_null("sum(rows) FILTER (WHERE NOT is_customer)")
    ownership_stats = entity_stats.agg(
        *to_aliased_columns(
            customers="count_if(is_customer)",
            accounts="count_if(NOT is_customer)",
            account_rows_per_customer=ratio(account_row_count, "count_if(is_customer)"),
            customers_without_account="count_if(is_customer AND links = 0)",
            shared_accounts="count_if(NOT is_customer AND links > 1)",
            mixed_status_accounts="count_if(NOT is_customer AND mixed)",
            mixed_status_customers="count_if(is_customer AND mixed)",
        )
    )
    return cross_join_all(
        profile_dataset(export).select("row_count", "duplicate_rows"), ownership_stats
    )
