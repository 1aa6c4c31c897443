"""Ranking metrics: ROC and precision-recall curves and the areas under them.

Inputs have the columns `model_name`, `churn_probability` and `churn`. Rows are aggregated by
probability first, so ties form a single curve point and a frequent probability reduces to one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.expressions import with_expressions, to_aliased_columns, is_in
from tenura.functions.numbers import ratio
from tenura.operators.ordering import running_totals
from tenura.sources.scratch import materialize

# Aggregates over the per-threshold counts. Cast to double so the pair count cannot overflow.
POSITIVE_NEGATIVE_PAIRS = "double(sum(positives)) * sum(negatives)"
ROC_AUC = ratio(
    "sum(negatives * (true_positives - positives / 2))", POSITIVE_NEGATIVE_PAIRS
)
PR_AUC = ratio(
    "sum(positives * (true_positives / (true_positives + false_positives)))",
    "sum(positives)",
)
CASE_COUNTS = {"cases": "sum(positives + negatives)", "churners": "sum(positives)"}

CLASS_COUNTS = {"positives": "count_if(churn = 1)", "negatives": "count_if(churn = 0)"}

HISTOGRAM_BINS = 1 << 16
ROC_TOLERANCE, PR_TOLERANCE = 0.005, 0.01


def cumulative_counts_by_threshold(labelled_df: DataFrame) -> DataFrame:
    """Count each class per model and distinct probability, with running totals at or above it."""
    counts_df = labelled_df.groupBy("model_name", "churn_probability").agg(
        *to_aliased_columns(**CLASS_COUNTS)
    )
    return running_totals(
        counts_df,
        order=[F.desc("churn_probability")],
        totals={"true_positives": "positives", "false_positives": "negatives"},
        within=["model_name"],
    )


def compute_curve_points(labelled_df: DataFrame) -> DataFrame:
    """Compute all points on each model's ROC and precision-recall curves."""
    return cumulative_counts_by_threshold(labelled_df).selectExpr(
        "model_name",
        "churn_probability AS threshold",
        "true_positives",
        "false_positives",
        f"{ratio('true_positives', 'true_positives_final')} AS recall_score",
        f"{ratio('false_positives', 'false_positives_final')} AS false_positive_rate",
        "true_positives / (true_positives + false_positives) AS precision_score",
    )


def _auc_with_error_bounds(labelled_df: DataFrame) -> DataFrame:
    """Estimate both AUCs from a histogram, with error bounds that hold for any ordering within a bin."""
    histogram_df = labelled_df.groupBy(
        "model_name",
        *to_aliased_columns(bin=f"floor(churn_probability * {HISTOGRAM_BINS})"),
    ).agg(
        *to_aliased_columns(
            **CLASS_COUNTS, tied="min(churn_probability) = max(churn_probability)"
        )
    )
    window = "OVER (PARTITION BY model_name ORDER BY bin DESC)"
    cumulative_df = with_expressions(
        histogram_df,
        true_positives=f"sum(positives) {window}",
        false_positives=f"sum(negatives) {window}",
    )
    # Upper bound: precision at the bin's last positive when its positives all rank above its negatives.
    # Lower bound: precision at the bin's first positive when they all rank below its negatives.
    exact = ratio("true_positives", "true_positives + false_positives")
    upper_bound = ratio(
        "true_positives", "true_positives + false_positives - negatives"
    )
    tp_at_first_positive = "true_positives - positives + 1"
    lower_bound = ratio(
        tp_at_first_positive, f"{tp_at_first_positive} + false_positives"
    )
    bounds_df = with_expressions(
        cumulative_df,
        best=f"if(tied, {exact}, {upper_bound})",
        worst=f"if(tied, {exact}, {lower_bound})",
    )
    return bounds_df.groupBy("model_name").agg(
        *to_aliased_columns(
            **CASE_COUNTS,
            approx_roc_auc=ROC_AUC,
            approx_pr_auc=ratio(
                "sum(positives * (best + worst) / 2)", "sum(positives)"
            ),
            roc_error=ratio(
                "sum(if(tied, 0, positives / 2 * negatives))", POSITIVE_NEGATIVE_PAIRS
            ),
            pr_error=ratio("sum(positives * (best - worst) / 2)", "sum(positives)"),
        )
    )


def estimate_auc_metrics(labelled_df: DataFrame) -> DataFrame:
    """Estimate ROC-AUC and average precision within fixed tolerances using one map-side aggregation.

    Falls back to exact metrics for models whose probabilities span too few bins to meet the tolerances.
    """
    estimates_df = materialize(_auc_with_error_bounds(labelled_df))
    exceeds_tolerance = f"roc_error > {ROC_TOLERANCE} OR pr_error > {PR_TOLERANCE}"
    fallback_models = [
        row.model_name for row in estimates_df.filter(exceeds_tolerance).collect()
    ]
    approx_df = estimates_df.drop("roc_error", "pr_error")
    if not fallback_models:
        return approx_df
    needs_fallback = is_in("model_name", fallback_models)
    exact_df = (
        cumulative_counts_by_threshold(labelled_df.filter(needs_fallback))
        .groupBy("model_name")
        .agg(
            *to_aliased_columns(
                **CASE_COUNTS, approx_roc_auc=ROC_AUC, approx_pr_auc=PR_AUC
            )
        )
    )
    return approx_df.filter(f"NOT {needs_fallback}").unionByName(exact_df)
