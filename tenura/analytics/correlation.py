"""Pairwise correlations among numeric features and the churn label."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from tenura.functions.expressions import with_expressions, literal
from tenura.operators.grouping import row_number
from tenura.operators.summaries import correlations, explode_rows


def correlation_matrix(
    customers: DataFrame, label_column: str, features: Sequence[str]
) -> DataFrame:
    """Return one row per ordered column pair, ranking features by their correlation with the label."""
    upper_triangle = correlations(
        customers, list(combinations_with_replacement([label_column, *features], 2))
    )
    symmetric_pairs = [
        {"a": "feature_a", "b": "feature_b", "wanted": "true"},
        {"a": "feature_b", "b": "feature_a", "wanted": "feature_a != feature_b"},
    ]
    matrix = (
        explode_rows(upper_triangle, ["complete_rows", "correlation"], symmetric_pairs)
        .filter("wanted")
        .selectExpr("a AS feature_a", "b AS feature_b", "complete_rows", "correlation")
    )
    is_rankable = f"feature_a = {literal(label_column)} AND feature_b != feature_a AND correlation IS NOT NULL"
    rank = row_number("correlation DESC, feature_b", [is_rankable])
    return with_expressions(matrix, churn_rank=f"if({is_rankable}, {rank}, NULL)")
