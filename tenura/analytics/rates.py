"""Churn rate aggregations by customer group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenura.functions.expressions import Expressions, literal, to_aliased_columns
from tenura.functions.numbers import percent
from tenura.operators.summaries import explode_rows

UNKNOWN_GROUP = "Unknown"


def group_name(value: str, null_label: str = UNKNOWN_GROUP) -> str:
    """Cast the value to a string group label, replacing nulls with `null_label`."""
    return f"coalesce(string({value}), {literal(null_label)})"


def churn_aggregates(label_column: str) -> Expressions:
    """Return aggregate expressions for the customer count, churner count and churn percentage."""
    churners = f"count_if({label_column} = 1)"
    return {
        "total_customers": "count(*)",
        "churn_customers": churners,
        "churn_rate_pct": percent(churners, "count(*)"),
    }


def aggregate_churn(
    customers: DataFrame, label_column: str, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Aggregate churn by the key columns. Extra aggregates precede the churn columns in the output."""
    return customers.groupBy(*keys).agg(
        *to_aliased_columns(**extra_aggs, **churn_aggregates(label_column))
    )


def aggregate_churn_by_dimension(
    customers: DataFrame, label_column: str, dimensions: Expressions
) -> DataFrame:
    """Aggregate churn by `dimension` and `group_label` for all dimensions in a single shuffle.

    Each dimension is a string expression. Customers are excluded from a dimension where it is null.
    """
    row_exprs = (
        {"dimension": literal(name), "group_label": expr}
        for name, expr in dimensions.items()
    )
    memberships = explode_rows(customers, [label_column], row_exprs).filter(
        "group_label IS NOT NULL"
    )
    return aggregate_churn(memberships, label_column, ["dimension", "group_label"])


def summarise_churn(customers: DataFrame, label_column: str) -> DataFrame:
    """Return one row with total, churned and non-churned customer counts and the churn rate."""
    return aggregate_churn(customers, label_column, []).selectExpr(
        "total_customers",
        "churn_customers",
        "total_customers - churn_customers AS non_churn_customers",
        "churn_rate_pct",
    )
