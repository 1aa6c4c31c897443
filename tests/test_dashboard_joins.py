"""Tests that retention dashboards join scores without a broadcast."""

from tenura.analytics.dashboards import build_retention_call_list
from tenura.functions.expressions import with_expressions
from tests.support import executed_plan


def test_scores_are_joined_to_snapshot_without_broadcast(spark):
    customers_df = spark.range(30).selectExpr(
        "string(id) AS customer_id", "id / 30 AS churn_probability"
    )
    scores_df = with_expressions(customers_df, risk_level="'HIGH'", predicted_churn="1")
    snapshot_df = with_expressions(
        customers_df.select("customer_id"),
        **dict.fromkeys(["zone", "branch_code", "customer_segment"], "'same'"),
        high_value_customer="false",
        is_active="true",
        actual_churn="0",
        total_balance="1D",
    )
    call_list_df = build_retention_call_list(snapshot_df, scores_df)
    assert call_list_df.count() == 20 and "Broadcast" not in executed_plan(call_list_df)
