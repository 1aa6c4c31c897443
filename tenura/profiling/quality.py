"""Data quality jobs for a new delivery: a dataset inventory and a quality score for the export."""

from pyspark.sql import DataFrame

from tenura.functions.expressions import (
    Expressions,
    with_expressions,
    if_else,
    literal,
    to_aliased_columns,
)
from tenura.functions.numbers import zero_if_null, percent
from tenura.operators.cleaning import clean_text
from tenura.operators.concurrency import map_concurrently, run_concurrently
from tenura.operators.grouping import row_number
from tenura.operators.summaries import (
    explode_rows,
    cross_join_all,
    summary_rows,
    union_labelled,
)
from tenura.profiling.columns import text_dictionary
from tenura.profiling.distributions import (
    implausible_dates,
    outlier_profile,
    with_date_numbers,
)
from tenura.profiling.grain import profile_dataset
from tenura.settings import DEFAULTS, Settings
from tenura.sources.delivery import EXPORT, Delivery
from tenura.sources.schemas import ALL_DATES, REFERENCE_TABLES, EXPORT_FIELDS
from tenura.sources.scratch import materialize
from tenura.sources.store import Store

MONEY_FIELDS = ("salary", "acct_balance", "amount")
MAX_QUALITY_SCORE = 100
# Maps each quality dimension to its severity and the points deducted if it has any findings.
PENALTIES = {
    "missing_values": ("Medium", 15),
    "duplicate_rows": ("High", 10),
    "invalid_dates": ("High", 10),
    "outliers": ("Medium", 5),
}


def run_inventory(delivery: Delivery, store: Store) -> DataFrame:
    """Report size, missing values and duplicates for the export and reference tables, and profile the export."""
    export = delivery.export()
    reference_names = [table.dataset for table in REFERENCE_TABLES]
    datasets = {
        EXPORT: export,
        **dict(zip(reference_names, map_concurrently(reference_names, delivery.read))),
    }
    inventory = union_labelled(
        "dataset", **{name: profile_dataset(df) for name, df in datasets.items()}
    )
    reports = store.write_reports(
        dataset_inventory=inventory,
        column_dictionary=text_dictionary(export, EXPORT_FIELDS),
    )
    return reports["dataset_inventory"]


def count_field_issues(export: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count missing values and implausible dates per field in one scan, using map-side aggregation."""

    def build_metrics(name: str) -> Expressions:
        missing_count = f"count(*) - count({name})"
        invalid_date_counts = (
            implausible_dates(name, settings).values() if name in ALL_DATES else ["0L"]
        )
        return {
            "column_name": literal(name),
            "missing_values": missing_count,
            "missing_pct": zero_if_null(percent(missing_count, "count(*)")),
            "invalid_dates": " + ".join(invalid_date_counts),
        }

    cleaned = with_date_numbers(clean_text(export, EXPORT_FIELDS), ALL_DATES)
    field_issues = summary_rows(cleaned, map(build_metrics, EXPORT_FIELDS))
    return with_expressions(
        field_issues, missing_rank=row_number("missing_values DESC, column_name")
    )


def score_export_quality(export: DataFrame, field_issues: DataFrame) -> DataFrame:
    """Score an export using its `count_field_issues` output, with findings and a penalty per dimension."""
    findings = cross_join_all(
        profile_dataset(export).selectExpr(
            "missing_cells AS missing_values", "duplicate_rows"
        ),
        field_issues.agg(*to_aliased_columns(invalid_dates="sum(invalid_dates)")),
        outlier_profile(export, MONEY_FIELDS).agg(
            *to_aliased_columns(outliers="sum(outliers)")
        ),
    )
    penalty_exprs = {
        name: if_else(f"{name} > 0", points, 0)
        for name, (_, points) in PENALTIES.items()
    }
    row_exprs = (
        {
            "quality_dimension": literal(name),
            "findings": name,
            "status": if_else(f"{name} > 0", "Warning", "Good"),
            "severity": literal(severity),
            "penalty": penalty_exprs[name],
            "quality_score": " - ".join(
                [literal(MAX_QUALITY_SCORE), *penalty_exprs.values()]
            ),
        }
        for name, (severity, _) in PENALTIES.items()
    )
    return explode_rows(findings, [], row_exprs)


def run_quality_assessment(
    delivery: Delivery, store: Store, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the export's quality score and rank its fields by missing values."""
    export = delivery.export()
    field_issues = materialize(count_field_issues(export, settings))
    ranking = field_issues.select(
        "missing_rank", "column_name", "missing_values", "missing_pct"
    )
    assessment, _ = run_concurrently(
        lambda: store.report("quality_assessment").replace(
            score_export_quality(export, field_issues)
        ),
        lambda: store.report("missing_value_ranking").replace(ranking),
    )
    return assessment
