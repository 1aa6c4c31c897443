"""Scores, predictions and risk bands derived from churn probabilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.banding import Bands
from tenura.functions.expressions import with_expressions, double, if_else, literal
from tenura.functions.numbers import percent
from tenura.operators.ordering import add_row_numbers
from tenura.operators.summaries import summary_rows
from tenura.settings import DEFAULTS, Settings

# Dashboards use three levels (lower bound inclusive); retention uses four tiers (upper bound inclusive).
RISK_LEVELS = Bands(("LOW", "MEDIUM", "HIGH"), (0.30, 0.50), edge_goes_up=True)
RISK_TIERS = Bands(("LOW", "MEDIUM", "HIGH", "CRITICAL"), (0.30, 0.50, 0.70))
BANDINGS = {"risk_level": RISK_LEVELS, "risk_tier": RISK_TIERS}


def churn_label(outcome: str) -> str:
    """Build an expression that maps 1 to CHURN and 0 to NON_CHURN, preserving nulls."""
    return f"if({outcome} IS NULL, NULL, {if_else(f'{outcome} = 1', 'CHURN', 'NON_CHURN')})"


def add_prediction_columns(
    scores_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add score, prediction and risk band columns. All are null when `churn_probability` is null."""
    prediction = f"int(churn_probability >= {double(settings.decision_threshold)})"
    return with_expressions(
        scores_df,
        churn_score="bround(100 * churn_probability, 2)",
        predicted_churn=prediction,
        prediction_label=churn_label(prediction),
        **{name: bands.label("churn_probability") for name, bands in BANDINGS.items()},
    )


def summarize_risk_bands(
    scores_df: DataFrame,
    group_keys: Sequence[str] = (),
    bandings: Sequence[str] = tuple(BANDINGS),
) -> DataFrame:
    """Compute the customer count, share and mean probability for each band, including empty bands."""

    def build_row(banding: str, band_order: int, band: str) -> dict[str, str]:
        in_band = f"{banding} = {literal(band)}"
        return {
            "banding": literal(banding),
            "band": literal(band),
            "band_order": literal(band_order),
            "customers": f"count_if({in_band})",
            "share_pct": percent(f"count_if({in_band})", "count(*)"),
            "avg_probability": f"avg(churn_probability) FILTER (WHERE {in_band})",
        }

    row_exprs = (
        build_row(banding, band_order, band)
        for banding in bandings
        for band_order, band in enumerate(BANDINGS[banding].labels, 1)
    )
    return summary_rows(scores_df, row_exprs, group_keys)


def rank_high_risk_customers(scores_df: DataFrame) -> DataFrame:
    """Return all HIGH and CRITICAL tier customers, ranked and sorted by descending probability."""
    columns = ["customer_no", "churn_probability", "churn_score", "risk_tier"]
    high_risk_df = scores_df.filter("risk_tier IN ('HIGH', 'CRITICAL')").select(
        *columns
    )
    ranked_df = add_row_numbers(
        high_risk_df, [F.desc("churn_probability"), F.asc("customer_no")], "risk_rank"
    )
    return ranked_df.select("risk_rank", *columns).orderBy("risk_rank")
