"""Reports on the score feed and scoring requests in a delivery folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenura.plans.modelling import modelling_from_export
from tenura.plans.target import target_from_export
from tenura.scoring import drift, feed, forms, metrics, monitoring, ranking, risk
from tenura.sources.delivery import Delivery
from tenura.sources.store import Store


def _load_labelled_cases(spark: SparkSession, folder: str) -> DataFrame:
    target_df = target_from_export(Delivery(spark, folder).export())
    return feed.labelled_cases(current_scores(spark, folder), target_df)


def current_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid score per customer and model, with its prediction, risk level and tier."""
    return feed.latest_scores(Delivery(spark, folder).read("score_feed"))


def risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's customer count and mean probability by risk level and by risk tier."""
    return risk.summarize_risk_bands(current_scores(spark, folder), ["model_name"])


def high_risk_list(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers that the active model scores as high or critical risk."""
    ranked_df = risk.rank_high_risk_customers(
        feed.filter_active_model(current_scores(spark, folder))
    )
    return Store.scratch(spark).csv("high_risk_list").replace(ranked_df)


def threshold_inference(
    spark: SparkSession,
    folder: str,
    candidates: Sequence[float] = metrics.CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Infer the decision threshold each model used from its recorded decisions."""
    return metrics.infer_thresholds(current_scores(spark, folder), candidates)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare production models using exact metrics on customers with a known outcome."""
    comparison_df = metrics.rank_models(
        metrics.model_metrics(_load_labelled_cases(spark, folder))
    )
    return Store.scratch(spark).report("model_comparison").replace(comparison_df)


def per_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's confusion matrix with per-class and averaged precision, recall and F1."""
    return metrics.class_report(_load_labelled_cases(spark, folder))


def threshold_sweep(
    spark: SparkSession,
    folder: str,
    thresholds: Sequence[float] = metrics.CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Report retention workload, precision and recall at each decision threshold."""
    sweep_df = metrics.sweep_thresholds(_load_labelled_cases(spark, folder), thresholds)
    return Store.scratch(spark).report("threshold_sweep").replace(sweep_df)


def ranking_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return all points on each model's ROC and precision-recall curves."""
    return ranking.compute_curve_points(_load_labelled_cases(spark, folder))


def approx_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return low-cost estimates of each model's ROC-AUC and average precision for routine monitoring."""
    return ranking.estimate_auc_metrics(_load_labelled_cases(spark, folder))


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed churn for each model in ten equal-width probability bins."""
    return monitoring.compute_calibration(_load_labelled_cases(spark, folder))


def retention_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Report the cumulative churners a retention campaign would reach, per model and risk decile."""
    return monitoring.cumulative_gains(_load_labelled_cases(spark, folder))


def risk_level_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize risk level transitions between each customer's first and latest score in the feed."""
    return monitoring.compute_risk_migration(Delivery(spark, folder).read("score_feed"))


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each request can be scored, along with any validation errors."""
    requests_df = forms.deduplicate_requests(
        Delivery(spark, folder).read("score_requests")
    )
    return forms.parse_requests(requests_df).select(*forms.VALIDATION_COLUMNS)


def request_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure per-feature drift between the scoring requests and the modelling dataset."""
    delivery = Delivery(spark, folder)
    return drift.feature_drift(
        modelling_from_export(delivery.export()), delivery.read("score_requests")
    )
