"""Exact classification metrics for labelled predictions (`model_name`, `churn_probability`, `churn`)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenura.functions.expressions import (
    Expressions,
    with_expressions,
    double,
    literal,
    to_aliased_columns,
)
from tenura.functions.numbers import zero_if_null, ratio
from tenura.operators.grouping import row_number
from tenura.operators.summaries import explode_rows, summary_rows
from tenura.scoring.ranking import (
    PR_AUC,
    ROC_AUC,
    CASE_COUNTS,
    cumulative_counts_by_threshold,
)
from tenura.settings import DEFAULTS, Settings

CANDIDATE_THRESHOLDS = (0.3, 0.4, 0.5, 0.6)


def _class_metrics(correct: str, predicted: str, actual: str) -> Expressions:
    """Build precision, recall and F1 expressions for one class. A zero denominator yields 0."""
    return {
        "precision_score": zero_if_null(ratio(correct, predicted)),
        "recall_score": zero_if_null(ratio(correct, actual)),
        "f1_score": zero_if_null(ratio(f"2 * {correct}", f"{predicted} + {actual}")),
    }


def _flagged_at(threshold: float) -> str:
    return f"(churn_probability >= {double(threshold)})"


def model_metrics(labelled_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute accuracy, precision, recall, F1, ROC-AUC and average precision for each model."""
    is_flagged = _flagged_at(settings.decision_threshold)
    aggregations = to_aliased_columns(
        **CASE_COUNTS,
        base_rate=ratio(CASE_COUNTS["churners"], CASE_COUNTS["cases"]),
        accuracy=ratio(
            f"sum(if({is_flagged}, positives, negatives))", CASE_COUNTS["cases"]
        ),
        **_class_metrics(
            correct=f"sum(if({is_flagged}, positives, 0))",
            predicted=f"sum(if({is_flagged}, positives + negatives, 0))",
            actual=CASE_COUNTS["churners"],
        ),
        roc_auc=ROC_AUC,
        pr_auc=PR_AUC,
    )
    return (
        cumulative_counts_by_threshold(labelled_df)
        .groupBy("model_name")
        .agg(*aggregations)
    )


def rank_models(metrics_df: DataFrame) -> DataFrame:
    """Rank models by recall, then ROC-AUC, since a missed churner costs more than an unnecessary call."""
    order_by = "recall_score DESC, roc_auc DESC NULLS LAST, model_name"
    return with_expressions(metrics_df, model_rank=row_number(order_by))


def confusion_matrices(
    labelled_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the four confusion matrix counts for each model."""
    is_flagged = _flagged_at(settings.decision_threshold)
    return labelled_df.groupBy("model_name").agg(
        *to_aliased_columns(
            true_negatives=f"count_if(churn = 0 AND NOT {is_flagged})",
            false_positives=f"count_if(churn = 0 AND {is_flagged})",
            false_negatives=f"count_if(churn = 1 AND NOT {is_flagged})",
            true_positives=f"count_if(churn = 1 AND {is_flagged})",
        )
    )


def class_report(labelled_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build each model's classification report: one row per class, plus macro and weighted averages."""
    actual_neg = "(true_negatives + false_positives)"
    actual_pos = "(false_negatives + true_positives)"
    predicted_neg = "(true_negatives + false_negatives)"
    predicted_pos = "(false_positives + true_positives)"
    neg_metrics = _class_metrics("true_negatives", predicted_neg, actual_neg)
    pos_metrics = _class_metrics("true_positives", predicted_pos, actual_pos)

    def average_metrics(neg_weight: str, pos_weight: str) -> Expressions:
        return {
            name: f"({neg_weight} * {neg_metrics[name]} + {pos_weight} * {pos_metrics[name]})"
            f" / ({neg_weight} + {pos_weight})"
            for name in neg_metrics
        }

    def build_row(
        name: str, non_churn_count: str, churn_count: str, metrics: Expressions
    ) -> Expressions:
        return {
            "report_line": literal(name),
            "support": f"{non_churn_count} + {churn_count}",
            "predicted_non_churn": non_churn_count,
            "predicted_churn": churn_count,
            **metrics,
        }

    row_exprs = [
        build_row("non_churn", "true_negatives", "false_positives", neg_metrics),
        build_row("churn", "false_negatives", "true_positives", pos_metrics),
        build_row("macro_avg", predicted_neg, predicted_pos, average_metrics("1", "1")),
        build_row(
            "weighted_avg",
            predicted_neg,
            predicted_pos,
            average_metrics(actual_neg, actual_pos),
        ),
    ]
    return explode_rows(
        confusion_matrices(labelled_df, settings), ["model_name"], row_exprs
    )


def sweep_thresholds(
    labelled_df: DataFrame, thresholds: Sequence[float] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Compute flagged customers, true positives, precision, recall and F1 per model and threshold."""
    if not thresholds:
        raise ValueError("a sweep needs at least one threshold")

    def build_row(threshold: float) -> Expressions:
        flagged_count = f"count_if({_flagged_at(threshold)})"
        true_positives = f"count_if({_flagged_at(threshold)} AND churn = 1)"
        return {
            "threshold": double(threshold),
            "customers_flagged": flagged_count,
            "churners_caught": true_positives,
            **_class_metrics(true_positives, flagged_count, "count_if(churn = 1)"),
        }

    return summary_rows(
        labelled_df, map(build_row, dict.fromkeys(thresholds)), ["model_name"]
    )


def infer_thresholds(
    scores_df: DataFrame, candidates: Sequence[float] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Measure each candidate threshold's agreement with a model's recorded decisions in `flagged`.

    The best candidate is marked `chosen`, with ties going to the first listed. Falls back to 0.5
    if `candidates` is empty.
    """
    match_counts = {
        threshold: f"count_if(flagged = int({_flagged_at(threshold)}))"
        for threshold in candidates or [DEFAULTS.decision_threshold]
    }
    counts_array = f"array({', '.join(match_counts.values())})"
    row_exprs = (
        {
            "threshold": double(threshold),
            "scored_customers": "count(*)",
            "agreeing_customers": count,
            "agreement": f"{count} / count(*)",
            "chosen": f"array_position({counts_array}, array_max({counts_array})) = {position}",
        }
        for position, (threshold, count) in enumerate(match_counts.items(), 1)
    )
    return summary_rows(scores_df, row_exprs, ["model_name"])
