"""Build the five dimension tables."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from tenura.functions.dates import date_key
from tenura.functions.expressions import (
    Expressions,
    double,
    if_else,
    literal,
    to_aliased_columns,
)
from tenura.functions.text import without_point_zero
from tenura.operators.grouping import compute_modes
from tenura.operators.merging import absent_from
from tenura.operators.quantiles import exact_quantiles
from tenura.scoring.feed import ACTIVE_MODEL, filter_active_model
from tenura.scoring.metrics import CANDIDATE_THRESHOLDS, infer_thresholds
from tenura.scoring.risk import RISK_LEVELS
from tenura.sources.literals import create_dataframe
from tenura.sources.schemas import STANDARD_DATES, to_ddl
from tenura.sources.scratch import materialize
from tenura.sources.store import Store
from tenura.warehouse.schema import AUDIT_COLUMNS, DIM_DATE, DIM_RISK

DEFAULT_CALENDAR_START = date(2020, 1, 1)
# Calendar start date used when the staging table contains no dates.
FALLBACK_CALENDAR_START = date(2000, 1, 1)
CALENDAR_MONTHS_AHEAD = 24

# Ordered from highest to lowest priority.
RECOMMENDED_ACTIONS = {
    "HIGH": "Priority retention intervention",
    "MEDIUM": "Targeted retention monitoring",
    "LOW": "Standard portfolio monitoring",
}

# Maps each customer dimension column to an expression over the modelling table.
CUSTOMER_ATTRIBUTES: Expressions = {
    "customer_id": "customer_no",
    "age": "age",
    "age_group": "tranche_age",
    "tenure": "anciennete_client_annees",
    "salary": "salaire",
    "salary_band": if_else("has_salaire", "AVAILABLE", "NOT_AVAILABLE"),
    "customer_segment": "segment",
    "kyc_status": if_else("kyc_risque_eleve", "HIGH_RISK", "STANDARD"),
    "residence_status": if_else("est_resident", "RESIDENT", "NON_RESIDENT"),
    "marital_status": "situation_familiale",
    "customer_type": "type_client",
    "kyc_score": "score_kyc",
    "file_status": if_else("dossier_complet", "COMPLETE", "INCOMPLETE"),
    "review_status": if_else("revue_en_retard", "OVERDUE", "UP_TO_DATE"),
    "is_tunisian": "est_tunisien",
    "is_resident": "est_resident",
    "completed_file": "dossier_complet",
}


def _insert_missing_dates(store: Store, date_ranges_df: DataFrame) -> DataFrame:
    """Append the dates missing from the calendar between each row's `first_day` and `last_day`, inclusive."""
    days_df = (
        date_ranges_df.filter("first_day <= last_day")
        .selectExpr(
            "explode(sequence(unix_date(first_day), unix_date(last_day))) AS day_no"
        )
        .distinct()
    )
    dates_df = days_df.selectExpr("date_from_unix_date(day_no) AS full_date").select(
        *to_aliased_columns(
            date_key=date_key("full_date"),
            full_date="full_date",
            day_number="day(full_date)",
            day_name="date_format(to_timestamp_ntz(full_date), 'EEEE')",
            month_number="month(full_date)",
            month_name="date_format(to_timestamp_ntz(full_date), 'MMMM')",
            quarter_number="quarter(full_date)",
            year_number="year(full_date)",
            year_month="substr(string(full_date), 1, 7)",
        )
    )
    calendar = store.table(DIM_DATE.name)
    existing_df = calendar.read_or_empty(to_ddl(DIM_DATE.columns))
    return calendar.append(absent_from(existing_df, dates_df, DIM_DATE.keys))


def _default_date_range(store: Store, as_of: date) -> DataFrame:
    date_range = (min(DEFAULT_CALENDAR_START, as_of), as_of)
    return create_dataframe(store.spark, [date_range], "first_day date, last_day date")


def initialize_calendar(store: Store, as_of: date) -> DataFrame:
    """Populate the calendar from its default start date through `as_of`."""
    return _insert_missing_dates(store, _default_date_range(store, as_of))


def extend_calendar(store: Store, staged_df: DataFrame, as_of: date) -> DataFrame:
    """Add the default date range and every day from the earliest staged date to two years after `as_of`."""
    min_date_expr = f"min(least({', '.join(STANDARD_DATES)}))"
    range_exprs = to_aliased_columns(
        first_day=f"coalesce({min_date_expr}, {literal(FALLBACK_CALENDAR_START)})",
        last_day=f"add_months({literal(as_of)}, {CALENDAR_MONTHS_AHEAD})",
    )
    return _insert_missing_dates(
        store, staged_df.agg(*range_exprs).union(_default_date_range(store, as_of))
    )


def build_dim_branch(staged_df: DataFrame) -> DataFrame:
    """Return one row per staged branch with its most frequent zone."""
    branches_df = staged_df.select(
        *to_aliased_columns(branch_code=without_point_zero("branch"), zone="lib_zone")
    )
    modes_df = compute_modes(branches_df, "branch_code", ["zone"]).filter(
        "branch_code IS NOT NULL"
    )
    return modes_df.selectExpr("branch_code", "main_zone AS zone")


def build_dim_customer(modelling_df: DataFrame) -> DataFrame:
    """Map the modelling table to the customer dimension's columns."""
    return modelling_df.select(*to_aliased_columns(**CUSTOMER_ATTRIBUTES))


def build_dim_risk(scores_df: DataFrame) -> DataFrame:
    """Return each risk level with its declared range and its observed min, max and median probability."""
    level_exprs = to_aliased_columns(
        **{
            level: f"if(risk_level = {literal(level)}, churn_probability, NULL)"
            for level in RISK_LEVELS.labels
        }
    )
    observed_stats = exact_quantiles(
        materialize(scores_df.select(*level_exprs)), RISK_LEVELS.labels, [0, 1, 0.5]
    )
    declared_ranges = dict(
        zip(RISK_LEVELS.labels, pairwise([0.0, *RISK_LEVELS.edges, 1.0]))
    )
    rows = [
        (level, priority, *declared_ranges[level], *observed_stats[level], action)
        for priority, (level, action) in enumerate(RECOMMENDED_ACTIONS.items(), 1)
    ]
    generated_columns = (DIM_RISK.surrogate_key, *AUDIT_COLUMNS)
    columns = {
        name: dtype
        for name, dtype in DIM_RISK.columns.items()
        if name not in generated_columns
    }
    return create_dataframe(scores_df.sparkSession, rows, to_ddl(columns))


def infer_operating_threshold(
    scores_df: DataFrame, candidates: Sequence[float] = CANDIDATE_THRESHOLDS
) -> float | None:
    """Return the threshold that best matches the active model's predictions, or None if it has no scores."""
    chosen_rows = (
        infer_thresholds(filter_active_model(scores_df), candidates)
        .filter("chosen")
        .collect()
    )
    return chosen_rows[0].threshold if chosen_rows else None


def build_dim_model(metrics_df: DataFrame, threshold: float | None) -> DataFrame:
    """Return each model's metrics and status. Only the active model has an operating threshold."""
    is_active = f"model_name = {literal(ACTIVE_MODEL)}"
    return metrics_df.selectExpr(
        "model_name",
        "'current' AS model_version",
        f"if({is_active}, {double(threshold)}, NULL) AS decision_threshold",
        "roc_auc",
        "pr_auc",
        "precision_score",
        "recall_score",
        "f1_score",
        f"{if_else(is_active, 'ACTIVE', 'CANDIDATE')} AS model_status",
    )
