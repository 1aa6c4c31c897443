"""Feature drift between scoring requests and the model's training population."""

from pyspark.sql import DataFrame

from tenura.functions.banding import Bands
from tenura.functions.expressions import (
    Expressions,
    with_expressions,
    double,
    to_aliased_columns,
    is_in,
)
from tenura.functions.numbers import zero_if_null, ratio
from tenura.operators.grouping import value_counts
from tenura.operators.quantiles import exact_quantiles, nearest_rank
from tenura.operators.summaries import union_all
from tenura.plans.features import MODEL_CATEGORIES, MODEL_FEATURES, MODEL_NUMBERS
from tenura.scoring.forms import (
    IS_VALID,
    deduplicate_requests,
    parse_requests,
    was_quoted,
)
from tenura.sources.literals import create_dataframe
from tenura.sources.scratch import materialize

DECILES = [step / 10 for step in range(1, 10)]
# Lower bound on bucket fractions, so the index stays finite when a bucket is empty in one population.
MIN_BUCKET_FRACTION = 0.0001


def _numeric_buckets(baseline: DataFrame) -> Expressions:
    deciles = exact_quantiles(baseline, MODEL_NUMBERS, DECILES, position=nearest_rank)

    def build_bucket_expr(name: str) -> str:
        edges = sorted({edge for edge in deciles[name] if edge is not None})
        band = Bands(range(len(edges) + 1), edges).label(name) if edges else "0"
        return f"if({name} IS NULL, NULL, string({band}))"

    return {name: build_bucket_expr(name) for name in MODEL_NUMBERS}


def _category_bucket(name: str, is_string: str) -> str:
    """Prefix the value with a type tag to distinguish the string "true" from the boolean."""
    return f"concat(if({is_string}, 'text ', 'other '), string({name}))"


def _bucket_counts(
    df: DataFrame, bucket_exprs: Expressions, count_column: str
) -> DataFrame:
    counts = value_counts(
        df.select(*to_aliased_columns(**bucket_exprs)), MODEL_FEATURES
    )
    return counts.toDF("feature", "bucket", count_column)


def feature_drift(modelling: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) between baseline customers and valid requests.

    Numeric features are bucketed by baseline decile and categorical features by value. Nulls get their
    own bucket, and unseen categories share another. The PSI is null if either population is empty.
    """
    baseline = materialize(modelling.select(*MODEL_FEATURES))
    valid_requests = materialize(
        parse_requests(deduplicate_requests(requests), marked=True)
    ).filter(IS_VALID)
    numeric_buckets = _numeric_buckets(baseline)
    dtypes = dict(baseline.dtypes)
    baseline_categories = {
        name: _category_bucket(name, str(dtypes[name] == "string"))
        for name in MODEL_CATEGORIES
    }
    request_categories = {
        name: _category_bucket(name, was_quoted(name)) for name in MODEL_CATEGORIES
    }
    count_dfs = [
        _bucket_counts(baseline, numeric_buckets | baseline_categories, "customers"),
        _bucket_counts(
            valid_requests, numeric_buckets | request_categories, "requests"
        ),
        create_dataframe(baseline.sparkSession, zip(MODEL_FEATURES), "feature string"),
    ]
    totals = to_aliased_columns(
        customers=zero_if_null("sum(customers)"), requests=zero_if_null("sum(requests)")
    )
    counts = with_expressions(
        union_all(count_dfs).groupBy("feature", "bucket").agg(*totals),
        unseen=f"bucket IS NOT NULL AND customers = 0 AND {is_in('feature', MODEL_CATEGORIES)}",
    )
    pooled = with_expressions(counts, bucket="if(unseen, '', bucket)")
    buckets = pooled.groupBy("feature", "bucket", "unseen").agg(*totals)

    def build_fraction_expr(column: str) -> str:
        return f"greatest({ratio(column, f'sum({column}) OVER (PARTITION BY feature)')}, {double(MIN_BUCKET_FRACTION)})"

    psi = "sum((observed - expected) * ln(observed / expected))"
    return (
        with_expressions(
            buckets,
            expected=build_fraction_expr("customers"),
            observed=build_fraction_expr("requests"),
        )
        .groupBy("feature")
        .agg(
            *totals,
            *to_aliased_columns(
                null_customers="sum(if(bucket IS NULL, customers, 0))",
                null_requests="sum(if(bucket IS NULL, requests, 0))",
                unseen_requests="sum(if(unseen, requests, 0))",
                stability_index=f"if(sum(customers) > 0 AND sum(requests) > 0, {psi}, NULL)",
            ),
        )
    )
