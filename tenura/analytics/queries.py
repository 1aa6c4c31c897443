"""Churn reports for a single delivery folder. Intermediate reports are written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from tenura.analytics import dashboards, segments, status
from tenura.analytics.correlation import correlation_matrix
from tenura.analytics.profiles import look_up_profiles
from tenura.analytics.rates import summarise_churn
from tenura.operators.summaries import union_labelled
from tenura.plans import snapshot
from tenura.plans.features import NUMERIC_FEATURES
from tenura.plans.modelling import modelling_from_export
from tenura.plans.target import target_from_export
from tenura.scoring.feed import active_scores, latest_scores
from tenura.sources.delivery import Delivery
from tenura.sources.scratch import materialize
from tenura.sources.store import Store


def _load_modelling_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return modelling_from_export(Delivery(spark, folder).export())


def _load_status_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Load labelled snapshot features, excluding those that require deduplication."""
    rows = snapshot.customer_rows(
        Delivery(spark, folder).export(), snapshot.SNAPSHOT_FIELDS
    )
    excluded_columns = (f"main_{name}" for name in snapshot.RELATIONSHIP_CODES)
    return snapshot.add_status_label(
        snapshot.snapshot_features(rows).drop(*excluded_columns)
    )


def _get_active_model_scores(delivery: Delivery) -> DataFrame:
    scores = active_scores(latest_scores(delivery.read("score_feed")))
    return scores.withColumnRenamed("customer_no", "customer_id")


def churn_segment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Report point-in-time churn by type, segment, compliance, salary, age, tenure and account count."""
    modelling = materialize(_load_modelling_dataset(spark, folder))
    return segments.run_segment_analysis(modelling, Store.scratch(spark))


def portfolio_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Return portfolio totals and four churn breakdowns with relative widths for bar charts."""
    return segments.build_portfolio_breakdowns(_load_modelling_dataset(spark, folder))


def churn_by_salary_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Report churn by salary quartile for customers with a non-null salary."""
    return segments.build_salary_quartile_report(_load_modelling_dataset(spark, folder))


def churn_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Return a churn drill-down by segment, customer type, age band and compliance risk."""
    return segments.decompose_churn(_load_modelling_dataset(spark, folder))


def churn_key_influencers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank categorical feature values by churn lift over the portfolio rate."""
    return segments.rank_key_influencers(_load_modelling_dataset(spark, folder))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute correlations among the churn label and the numeric modelling features."""
    return correlation_matrix(
        _load_modelling_dataset(spark, folder), "churn", NUMERIC_FEATURES
    )


def customer_profile_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up model features and display labels for every customer in the customer feed."""
    feed = Delivery(spark, folder).read("customer_feed")
    return look_up_profiles(
        _load_modelling_dataset(spark, folder), feed, "customer_number"
    )


def status_churn_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Report status-based churn by snapshot profile and product ownership."""
    labelled = materialize(
        _load_status_dataset(spark, folder).select(*status.STATUS_INPUT_COLUMNS)
    )
    return status.run_status_analysis(labelled, Store.scratch(spark))


def status_churn_by_quintile(spark: SparkSession, folder: str) -> DataFrame:
    """Report status-based churn by balance and salary quintile."""
    rows = snapshot.customer_rows(
        Delivery(spark, folder).export(), snapshot.FINANCIAL_FIELDS
    )
    profiles = snapshot.financial_profiles(rows)
    return status.build_quintile_report(
        snapshot.add_status_label(profiles), ["total_balance", "salary"]
    )


def status_feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute correlations among the status label and the numeric snapshot features."""
    return correlation_matrix(
        _load_status_dataset(spark, folder),
        status.LABEL,
        status.STATUS_NUMERIC_FEATURES,
    )


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer count, churner count and churn rate for both churn definitions."""
    export = Delivery(spark, folder).export()
    rows = snapshot.customer_rows(export, snapshot.PORTFOLIO_FIELDS)
    labelled = snapshot.add_status_label(
        snapshot.account_portfolios(rows, ["account_status"])
    )
    return union_labelled(
        "dataset",
        point_in_time=summarise_churn(target_from_export(export), "churn"),
        status=summarise_churn(labelled, status.LABEL),
    )
