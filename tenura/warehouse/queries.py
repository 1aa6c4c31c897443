"""Trial loads of a single delivery folder into a temporary warehouse.

Some loads run twice and return the second result to demonstrate idempotency.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tenura.functions.expressions import with_expressions
from tenura.models.classifiers import BOOSTED
from tenura.operators.concurrency import run_concurrently
from tenura.plans.modelling import MODELLING_TABLE, modelling_from_export
from tenura.plans.staging import stage_rows
from tenura.plans.target import target_from_export
from tenura.scoring.feed import active_scores, latest_scores
from tenura.settings import DEFAULTS, Settings
from tenura.sources.delivery import Delivery
from tenura.sources.schemas import STANDARD_DATES
from tenura.sources.scratch import materialize
from tenura.sources.store import Store
from tenura.warehouse import dimensions
from tenura.warehouse.customer_feed import run_customer_feed_load
from tenura.warehouse.merges import merge_dimension
from tenura.warehouse.schema import (
    AUDIT_COLUMNS,
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_MODEL,
    DIM_RISK,
    FACT_SCORING,
    Dimension,
)

# Move the default reporting date back one week, and the reference date for the target and features back one year.
PREVIOUS_REPORT_SETTINGS = replace(
    DEFAULTS,
    as_of=DEFAULTS.as_of - timedelta(weeks=1),
    reference_date=DEFAULTS.reference_date.replace(
        year=DEFAULTS.reference_date.year - 1
    ),
)


def _merge_twice(dimension: Dimension, df: DataFrame) -> DataFrame:
    store = Store.scratch(df.sparkSession)
    merge_dimension(store, dimension, df)
    return merge_dimension(store, dimension, df).drop(*AUDIT_COLUMNS, "merge_action")


def customer_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivered customer dimension after upserting each customer's last feed row."""
    return run_customer_feed_load(Delivery(spark, folder), Store.scratch(spark)).drop(
        *AUDIT_COLUMNS
    )


def dim_date_load(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the default calendar, extended from the earliest staged date to two years after the as-of date."""
    store = Store.scratch(spark)
    initial_df = dimensions.initialize_calendar(store, settings.as_of).selectExpr(
        "date_key", "true AS known"
    )
    staged_df = stage_rows(Delivery(spark, folder).export(STANDARD_DATES), settings)
    extended_df = dimensions.extend_calendar(store, staged_df, settings.as_of)
    return with_expressions(
        extended_df.join(initial_df, "date_key", "left"), newly_added="known IS NULL"
    ).drop("known")


def dim_risk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the risk dimension with each level's declared and observed range, priority and action."""
    scores_df = active_scores(latest_scores(Delivery(spark, folder).read("score_feed")))
    merged_df = merge_dimension(
        Store.scratch(spark), DIM_RISK, dimensions.build_dim_risk(scores_df)
    )
    return merged_df.drop(*AUDIT_COLUMNS, "merge_action")
