"""Process the feed of churn probabilities from deployed models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenura.operators.cleaning import clean_text, complete_rows, normalise_ids
from tenura.operators.grouping import last_row_per_key
from tenura.operators.joins import hint_shuffle_join
from tenura.scoring.risk import add_prediction_columns
from tenura.settings import DEFAULTS, Settings

# The model whose scores the bank acts on.
ACTIVE_MODEL = "boosted_trees"

SCORE_COLUMNS = ("score_id", "scored_at", "churn_probability", "flagged")


def filter_valid_scores(feed: DataFrame) -> DataFrame:
    """Keep rows with a customer ID, a model name and a probability in [0, 1]."""
    in_range = feed.filter("churn_probability >= 0 AND churn_probability <= 1")
    cleaned = clean_text(normalise_ids(in_range, ["customer_no"]), ["model_name"])
    return complete_rows(cleaned, ["customer_no", "model_name"])


def latest_score_per_key(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest score per key by `scored_at`, breaking ties by latest arrival (`score_id`)."""
    return last_row_per_key(scores, keys, ["scored_at", "score_id"], SCORE_COLUMNS)


def latest_scores(feed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the latest valid score per customer and model, with its prediction and risk bands."""
    return add_prediction_columns(
        latest_score_per_key(filter_valid_scores(feed), ["customer_no", "model_name"]),
        settings,
    )


def filter_active_model(scores: DataFrame) -> DataFrame:
    """Keep only the active model's rows."""
    return scores.filter(f"model_name = '{ACTIVE_MODEL}'")


def active_scores(scores: DataFrame) -> DataFrame:
    """Project the active model's `latest_scores` to the warehouse schema, using the recorded prediction."""
    return filter_active_model(scores).selectExpr(
        "customer_no",
        "churn_probability",
        "churn_score",
        "risk_level",
        "flagged AS predicted_churn",
    )


def labelled_cases(scores: DataFrame, target: DataFrame) -> DataFrame:
    """Join scores to known churn labels, returning `model_name`, `churn_probability` and `churn`."""
    joined = scores.join(
        hint_shuffle_join(target.select("customer_no", "churn")), "customer_no"
    )
    return joined.select("model_name", "churn_probability", "churn")
