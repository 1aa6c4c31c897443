"""Routine monitoring of production models: predictive performance and score changes over time."""

from pyspark.sql import DataFrame

from tenura.functions.banding import Bands
from tenura.functions.dates import to_utc_wall_clock
from tenura.functions.expressions import with_expressions, literal, to_aliased_columns
from tenura.functions.numbers import percent, ratio
from tenura.operators.summaries import summary_rows
from tenura.plans.target import TARGET_TABLE
from tenura.scoring import metrics
from tenura.scoring.feed import labelled_cases, latest_scores, filter_valid_scores
from tenura.scoring.ranking import cumulative_counts_by_threshold
from tenura.scoring.risk import RISK_LEVELS, summarize_risk_bands
from tenura.settings import DEFAULTS, Settings
from tenura.sources.delivery import Delivery
from tenura.sources.scratch import materialize
from tenura.sources.store import Store

PROBABILITY_BINS = Bands(
    range(1, 11), [step / 10 for step in range(1, 10)], edge_goes_up=True
)


def compute_calibration(labelled_df: DataFrame) -> DataFrame:
    """Compare predicted and observed churn for each model in ten equal-width probability bins.

    Class weights inflate probabilities, so this shows the actual churn rate for a given score.
    """
    return labelled_df.groupBy(
        "model_name",
        *to_aliased_columns(band_no=PROBABILITY_BINS.label("churn_probability")),
    ).agg(
        *to_aliased_columns(
            cases="count(*)",
            churners="count_if(churn = 1)",
            mean_probability="avg(churn_probability)",
            observed_rate="avg(churn)",
            brier_score="avg(pow(churn_probability - churn, 2))",
        )
    )


def cumulative_gains(labelled_df: DataFrame) -> DataFrame:
    """Compute each model's cumulative gains and lift by decile, highest risk first.

    If a cutoff falls within a group of tied probabilities, that group's churners are prorated.
    """
    counts_df = with_expressions(
        cumulative_counts_by_threshold(labelled_df),
        tied="positives + negatives",
        ahead="true_positives + false_positives - positives - negatives",
        everyone="true_positives_final + false_positives_final",
    )

    def build_row(called_pct: int) -> dict[str, str]:
        included_fraction = (
            f"least(greatest((everyone * {called_pct} / 100 - ahead) / tied, 0), 1)"
        )
        true_positives = f"sum(positives * {included_fraction})"
        return {
            "called_pct": literal(called_pct),
            "churners_caught": true_positives,
            "caught_pct": percent(true_positives, "sum(positives)"),
            "lift": ratio(
                percent(true_positives, "sum(positives)"), literal(called_pct)
            ),
        }

    return summary_rows(counts_df, map(build_row, range(10, 101, 10)), ["model_name"])


def compute_risk_migration(feed_df: DataFrame) -> DataFrame:
    """Summarize risk level transitions between each customer's first and latest score, per model.

    Customers scored on only one UTC day are excluded, as their risk has had no time to change.
    """
    score_date = f"date({to_utc_wall_clock('scored_at')})"
    sort_key = "struct(scored_at, score_id)"
    rescored_df = (
        filter_valid_scores(feed_df)
        .groupBy("model_name", "customer_no")
        .agg(
            *to_aliased_columns(
                earliest=f"min_by(churn_probability, {sort_key})",
                latest=f"max_by(churn_probability, {sort_key})",
                rescored=f"min({score_date}) < max({score_date})",
            )
        )
        .filter("rescored")
    )
    level_columns = to_aliased_columns(
        from_level=RISK_LEVELS.label("earliest"), to_level=RISK_LEVELS.label("latest")
    )
    transitions_df = rescored_df.groupBy("model_name", *level_columns).agg(
        *to_aliased_columns(customers="count(*)", mean_change="avg(latest - earliest)")
    )
    from_level_total = "sum(customers) OVER (PARTITION BY model_name, from_level)"
    return with_expressions(
        transitions_df, from_level_share_pct=percent("customers", from_level_total)
    )


def run_score_monitoring(
    delivery: Delivery, store: Store, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write all score feed reports using the stored target labels and return the model comparison."""
    feed_df = delivery.read("score_feed")
    scores_df = materialize(latest_scores(feed_df, settings))
    labelled_df = materialize(
        labelled_cases(scores_df, store.table(TARGET_TABLE).read())
    )
    reports = store.write_reports(
        model_comparison=metrics.rank_models(
            metrics.model_metrics(labelled_df, settings)
        ),
        per_class_report=metrics.class_report(labelled_df, settings),
        threshold_sweep=metrics.sweep_thresholds(labelled_df),
        threshold_inference=metrics.infer_thresholds(scores_df),
        risk_summary=summarize_risk_bands(scores_df, ["model_name"]),
        score_calibration=compute_calibration(labelled_df),
        retention_gains=cumulative_gains(labelled_df),
        risk_level_migration=compute_risk_migration(feed_df),
    )
    return reports["model_comparison"]
