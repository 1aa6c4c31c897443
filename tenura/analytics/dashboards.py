"""Tables for the portfolio, churn and retention dashboards.

They are built from the snapshot fact joined to its dimensions, as returned by `warehouse.facts`.
"""

from pyspark.sql import DataFrame

from tenura.analytics.rates import aggregate_churn, group_name
from tenura.functions.expressions import with_expressions, to_aliased_columns
from tenura.functions.numbers import zero_if_null, percent, ratio
from tenura.operators.cleaning import map_columns
from tenura.operators.grouping import row_number, top_n_per_key
from tenura.operators.joins import hint_shuffle_join
from tenura.settings import DEFAULTS, Settings
from tenura.sources.scratch import materialize
from tenura.sources.store import Store
from tenura.warehouse.facts import read_scoring, read_snapshot

CALLS_PER_BRANCH = 20


def _join_scores(snapshot: DataFrame, scoring: DataFrame) -> DataFrame:
    scores = scoring.select(
        "customer_id", "risk_level", "churn_probability", "predicted_churn"
    )
    return snapshot.join(hint_shuffle_join(scores), "customer_id", "left")


def portfolio_by_branch(snapshot: DataFrame) -> DataFrame:
    """Aggregate customers, activity, accounts and balances by zone, branch and segment."""
    keys = ["zone", "branch_code", "customer_segment"]
    aggregated = (
        map_columns(snapshot, keys, group_name)
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                customers="count(*)",
                active_customers="count_if(is_active)",
                high_value_customers="count_if(high_value_customer)",
                accounts="sum(account_count)",
                total_balance=zero_if_null("sum(total_balance)"),
                accounts_per_customer="sum(account_count) / count(*)",
            )
        )
    )
    return with_expressions(
        aggregated, portfolio_share_pct=percent("customers", "sum(customers) OVER ()")
    )


def churn_concentration(snapshot: DataFrame) -> DataFrame:
    """Rank branches by churner count and compute their cumulative share of total churn."""
    keys = ["branch_code", "zone"]
    branches = aggregate_churn(
        map_columns(snapshot, keys, group_name), "actual_churn", keys
    ).toDF(*keys, "customers", "churners", "churn_rate_pct")
    order_by = "churners DESC, branch_code, zone"
    total_churners = "sum(churners) OVER ()"
    return with_expressions(
        branches,
        lift=ratio("churn_rate_pct", percent(total_churners, "sum(customers) OVER ()")),
        branch_rank=row_number(order_by),
        churn_share_pct=percent("churners", total_churners),
        cumulative_share_pct=percent(
            f"sum(churners) OVER (ORDER BY {order_by})", total_churners
        ),
    )


def risk_exposure(snapshot: DataFrame, scoring: DataFrame) -> DataFrame:
    """Aggregate customers and balances by zone and risk level, including unscored customers."""
    customer_risk = with_expressions(
        _join_scores(snapshot, scoring),
        zone=group_name("zone"),
        risk_level=group_name("risk_level", "UNSCORED"),
    )
    aggregated = customer_risk.groupBy("zone", "risk_level").agg(
        *to_aliased_columns(
            customers="count(*)",
            flagged_customers="count_if(predicted_churn = 1)",
            high_value_customers="count_if(high_value_customer)",
            total_balance=zero_if_null("sum(total_balance)"),
            high_value_balance=zero_if_null(
                "sum(total_balance) FILTER (WHERE high_value_customer)"
            ),
            avg_probability="avg(churn_probability)",
        )
    )
    zone_total = "sum(customers) OVER (PARTITION BY zone)"
    return with_expressions(aggregated, zone_share_pct=percent("customers", zone_total))


def build_retention_call_list(
    snapshot: DataFrame, scoring: DataFrame, per_branch: int = CALLS_PER_BRANCH
) -> DataFrame:
    """Return each branch's top active high-risk customers: high-value first, then by churn probability."""
    candidates = _join_scores(snapshot, scoring).filter(
        "risk_level = 'HIGH' AND is_active"
    )
    order_by = "high_value_customer DESC, churn_probability DESC, customer_id"
    by_branch = map_columns(candidates, ["branch_code"], group_name)
    return top_n_per_key(
        by_branch, ["branch_code"], order_by, per_branch, "call_rank"
    ).select(
        "branch_code",
        "call_rank",
        "customer_id",
        "customer_segment",
        "churn_probability",
        "high_value_customer",
        "total_balance",
    )


def run_dashboards(store: Store, settings: Settings = DEFAULTS) -> dict[str, DataFrame]:
    """Write the four dashboard tables from the warehouse fact tables for the as-of date."""
    snapshot = materialize(read_snapshot(store, settings.as_of))
    scoring = read_scoring(store, settings.as_of, active_only=True)
    return store.write_reports(
        portfolio_overview=portfolio_by_branch(snapshot),
        branch_churn_concentration=churn_concentration(snapshot),
        risk_exposure_by_zone=risk_exposure(snapshot, scoring),
        retention_priority_list=build_retention_call_list(snapshot, scoring),
    )
