"""Status-based churn reports on snapshot features as of the extraction date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenura.analytics.rates import (
    aggregate_churn,
    aggregate_churn_by_dimension,
    summarise_churn,
)
from tenura.functions.banding import Bands
from tenura.functions.expressions import Expressions, if_else, literal
from tenura.operators.checks import validate_and_count_classes
from tenura.operators.concurrency import run_concurrently
from tenura.operators.quantiles import exact_quantiles
from tenura.operators.summaries import explode_rows
from tenura.plans.snapshot import PRODUCT_KEYWORDS
from tenura.sources.scratch import materialize
from tenura.sources.store import Store

LABEL = "target_churn"

ACCOUNT_GROUPS = Bands(
    ("0 Account", "1 Account", "2-3 Accounts", "4-5 Accounts", ">5 Accounts"),
    (0, 1, 3, 5),
)
TENURE_GROUPS = Bands(
    ("<2 Years", "2-5 Years", "5-10 Years", "10-20 Years", ">20 Years"),
    (2, 5, 10, 20),
    at_least=0,
    at_most=100,
)
CATEGORICAL_DIMENSIONS = (
    "age_group",
    "customer_segment",
    "kyc_risk_level",
    "review_status",
    "balance_level",
    "salary_level",
)
# Columns required by `run_status_analysis`.
STATUS_INPUT_COLUMNS = (
    "customer_no",
    LABEL,
    "nb_accounts",
    "customer_tenure_years",
    *CATEGORICAL_DIMENSIONS,
    *PRODUCT_KEYWORDS,
)
# Numeric snapshot features to correlate with the label.
STATUS_NUMERIC_FEATURES = (
    "age",
    "customer_tenure_years",
    "nb_accounts",
    "active_accounts",
    "total_balance",
    "avg_balance",
    "nb_products",
    "account_diversity",
    "active_account_ratio",
    "balance_to_salary_ratio",
    "nb_branches",
    "nb_currencies",
    "days_since_last_review",
    "days_to_next_review",
)
QUINTILE_EDGES = (0, 0.2, 0.4, 0.6, 0.8, 1)


def build_status_report(labelled: DataFrame) -> DataFrame:
    """Report churn for eight profile dimensions and for the owners of each product type."""
    dimensions = {
        **{name: name for name in CATEGORICAL_DIMENSIONS},
        "account_group": ACCOUNT_GROUPS.label("nb_accounts"),
        "tenure_group": TENURE_GROUPS.label("customer_tenure_years"),
        **{name: if_else(f"{name} = 1", name, None) for name in PRODUCT_KEYWORDS},
    }
    # A customer can own several products, so each product is aggregated as a separate dimension.
    replacements = dict.fromkeys(PRODUCT_KEYWORDS, "product_owned")
    return aggregate_churn_by_dimension(labelled, LABEL, dimensions).replace(
        replacements, subset=["dimension"]
    )


def run_status_analysis(labelled: DataFrame, store: Store) -> DataFrame:
    """Validate keys and labels, then write the report partitioned by dimension and an overall summary."""
    validate_and_count_classes(labelled, "customer_no", LABEL, "the status dataset")
    report, _ = run_concurrently(
        lambda: store.report("status_churn_by_profile").replace(
            build_status_report(labelled), "dimension"
        ),
        lambda: store.report("status_churn_summary").replace(
            summarise_churn(labelled, LABEL)
        ),
    )
    return report


def _quintile_expressions(
    measure: str, quantiles: Sequence[float | None]
) -> Expressions:
    edges = sorted({edge or 0.0 for edge in quantiles})
    lower_edges = edges[:-1] or edges
    upper_edges = edges[1:] or edges
    labels = {
        "band_no": range(1, len(upper_edges) + 1),
        "lower_edge": lower_edges,
        "upper_edge": upper_edges,
    }
    return {
        "measure": literal(measure),
        **{
            name: Bands(values, upper_edges[:-1]).label(measure)
            for name, values in labels.items()
        },
    }


def build_quintile_report(labelled: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Report churn by exact quintile of each measure. Quintiles with duplicate edges are merged."""
    measure_values = materialize(labelled.select(LABEL, *measures))
    edges = exact_quantiles(measure_values, measures, QUINTILE_EDGES)
    banded = explode_rows(
        measure_values,
        [LABEL],
        (_quintile_expressions(name, edges[name]) for name in measures),
    )
    return aggregate_churn(
        banded, LABEL, ["measure", "band_no", "lower_edge", "upper_edge"]
    )
