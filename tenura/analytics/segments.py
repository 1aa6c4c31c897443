"""Point-in-time churn reports by customer segment, built from the modelling table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenura.analytics.rates import (
    aggregate_churn,
    aggregate_churn_by_dimension,
    group_name,
)
from tenura.functions.banding import Bands
from tenura.functions.expressions import with_expressions, literal, to_aliased_columns
from tenura.functions.numbers import zero_if_null, percent, ratio
from tenura.operators.checks import validate_and_count_classes
from tenura.operators.cleaning import map_columns
from tenura.operators.grouping import row_number
from tenura.operators.quantiles import QUARTILES, exact_quantiles
from tenura.plans.clean import UNKNOWN
from tenura.plans.features import MODEL_CATEGORIES
from tenura.plans.modelling import AGE_BANDS
from tenura.plans.target import SMALL_GROUP_THRESHOLD
from tenura.sources.scratch import materialize
from tenura.sources.store import Store

TENURE_GROUPS = Bands(
    ("0-2 Years", "2-5 Years", "5-10 Years", "10-20 Years", "20+ Years"),
    (2, 5, 10, 20),
    at_least=0,
)
ACCOUNT_GROUPS = Bands(
    ("1 Account", "2-3 Accounts", "4-5 Accounts", "More Than 5"), (1, 3, 5)
)
SALARY_GROUPS = ("Low", "Medium-Low", "Medium-High", "High")

CATEGORICAL_DIMENSIONS = (
    "type_client",
    "segment",
    "score_kyc",
    "revue_en_retard",
    "has_salaire",
)
# Dimensions sorted in band order, mapped to their bands and numeric source column.
BANDED_DIMENSIONS = {
    "tranche_age": (AGE_BANDS, "age"),
    "tenure_group": (TENURE_GROUPS, "anciennete_client_annees"),
    "account_group": (ACCOUNT_GROUPS, "nb_comptes"),
}
# Drill-down dimensions, from coarsest to finest.
HIERARCHY = ("segment", "type_client", "tranche_age", "score_kyc")
ALL_GROUP = "All"


def build_segment_report(modelling: DataFrame) -> DataFrame:
    """Report churn for eight dimensions, ranking bands by position and other groups by descending rate."""
    categorical = {name: group_name(name, UNKNOWN) for name in CATEGORICAL_DIMENSIONS}
    banded = {
        name: bands.label(column) for name, (bands, column) in BANDED_DIMENSIONS.items()
    }
    position_cases = " ".join(
        f"WHEN {literal(name)} THEN {bands.position('group_label')}"
        for name, (bands, _) in BANDED_DIMENSIONS.items()
    )
    order_by = f"CASE dimension {position_cases} END, churn_rate_pct DESC, group_label"
    groups = aggregate_churn_by_dimension(modelling, "churn", categorical | banded)
    return with_expressions(groups, sort_order=row_number(order_by, ["dimension"]))


def run_segment_analysis(modelling: DataFrame, store: Store) -> DataFrame:
    """Validate the modelling table's keys and labels, then write the report partitioned by dimension."""
    validate_and_count_classes(modelling, "customer_no", "churn", "the modelling table")
    return store.report("churn_by_segment").replace(
        build_segment_report(modelling), "dimension"
    )


def build_portfolio_breakdowns(modelling: DataFrame) -> DataFrame:
    """Return portfolio totals and four breakdowns, comparing each rate with its breakdown's maximum."""
    dimensions = {
        "portfolio": literal(ALL_GROUP),
        **{name: group_name(name) for name in HIERARCHY},
    }
    max_rate = "max(churn_rate_pct) OVER (PARTITION BY dimension)"
    return aggregate_churn_by_dimension(modelling, "churn", dimensions).selectExpr(
        "dimension AS breakdown",
        "group_label",
        "total_customers",
        "churn_customers",
        "total_customers - churn_customers AS non_churn_customers",
        "churn_rate_pct",
        f"{zero_if_null(percent('churn_rate_pct', max_rate))} AS relative_width_pct",
        f"{row_number('churn_rate_pct DESC, group_label', ['dimension'])} AS rate_rank",
    )


def build_salary_quartile_report(modelling: DataFrame) -> DataFrame:
    """Report churn by exact salary quartile for customers with a non-null salary."""
    with_salary = materialize(
        modelling.select("salaire", "churn").filter("salaire IS NOT NULL")
    )
    edges = exact_quantiles(with_salary, ["salaire"], QUARTILES)["salaire"]
    bands = Bands(SALARY_GROUPS, [edge or 0.0 for edge in edges])
    banded = with_expressions(with_salary, salary_group=bands.label("salaire"))
    return aggregate_churn(
        banded,
        "churn",
        ["salary_group"],
        group_order=bands.position("salary_group"),
        min_salary="min(salaire)",
        max_salary="max(salaire)",
    )


def decompose_churn(
    modelling: DataFrame, hierarchy: Sequence[str] = HIERARCHY
) -> DataFrame:
    """Roll up churn over a hierarchy, with each node's share of parent churn and lift over the portfolio."""
    nodes = (
        map_columns(modelling, hierarchy, group_name)
        .rollup(*hierarchy)
        .agg(
            *to_aliased_columns(
                depth=f"{len(hierarchy)} - bit_count(grouping_id())",
                customers="count(*)",
                churners="count_if(churn = 1)",
                churn_rate_pct=percent("count_if(churn = 1)", "count(*)"),
            )
        )
    )
    # Sibling counts sum to the parent total, and counts at each depth sum to the portfolio total.
    sibling_window = f"PARTITION BY depth, slice(array({', '.join(hierarchy)}), 1, greatest(depth - 1, 0))"
    parent_share = percent("churners", f"sum(churners) OVER ({sibling_window})")
    overall_rate = percent(
        "sum(churners) OVER (PARTITION BY depth)",
        "sum(customers) OVER (PARTITION BY depth)",
    )
    return nodes.fillna(ALL_GROUP, list(hierarchy)).selectExpr(
        "depth",
        *hierarchy,
        "customers",
        "churners",
        "churn_rate_pct",
        f"if(depth > 0, {parent_share}, NULL) AS parent_share_pct",
        f"{ratio('churn_rate_pct', overall_rate)} AS lift",
    )


def rank_key_influencers(
    modelling: DataFrame, features: Sequence[str] = MODEL_CATEGORIES
) -> DataFrame:
    """Compare churn with and without each feature value. Only groups above the size threshold are ranked."""
    groups = aggregate_churn_by_dimension(
        modelling, "churn", {name: group_name(name) for name in features}
    ).toDF("feature", "feature_value", "customers", "churners", "churn_rate_pct")
    total_customers = "sum(customers) OVER (PARTITION BY feature)"
    total_churners = "sum(churners) OVER (PARTITION BY feature)"
    meets_min_size = f"customers > {SMALL_GROUP_THRESHOLD}"
    rank = row_number("churn_rate_pct DESC, feature, feature_value", [meets_min_size])
    return with_expressions(
        groups,
        other_rate_pct=percent(
            f"{total_churners} - churners", f"{total_customers} - customers"
        ),
        lift=ratio("churn_rate_pct", percent(total_churners, total_customers)),
        influence_rank=f"if({meets_min_size}, {rank}, NULL)",
    )
