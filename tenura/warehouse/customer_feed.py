"""Upsert customer updates from an external system into the customer dimension."""

from pyspark.sql import DataFrame

from tenura.errors import MissingInputError
from tenura.functions.banding import Bands
from tenura.functions.expressions import with_expressions, to_aliased_columns
from tenura.functions.numbers import read_number
from tenura.functions.text import without_point_zero
from tenura.operators.cleaning import (
    clean_text,
    normalise_column_names,
    resolve_aliases,
)
from tenura.operators.concurrency import run_concurrently
from tenura.operators.grouping import last_row_per_key
from tenura.operators.quantiles import QUARTILES, exact_quantiles
from tenura.sources.delivery import Delivery
from tenura.sources.schemas import LINE_NO
from tenura.sources.scratch import materialize
from tenura.sources.store import Store
from tenura.warehouse.merges import merge_dimension
from tenura.warehouse.run_log import RunLog
from tenura.warehouse.schema import DIM_CUSTOMER
from tenura.warehouse.upgrade import adopt_customers

# Accepted source column names for each attribute, in order of preference.
ALIASES = {
    "customer_id": (
        "customer_id",
        "customerid",
        "customer_number",
        "customer_no",
        "id_customer",
    ),
    "age": ("age", "customer_age"),
    "tenure": ("tenure", "customer_tenure", "relationship_duration"),
    "salary": ("salary", "estimatedsalary", "estimated_salary", "income"),
    "customer_segment": ("customer_segment", "segment", "customer_category"),
    "kyc_status": ("kyc_status", "kyc", "kyc_level"),
    "residence_status": ("residence_status", "residency", "residence"),
}
NUMERIC_ATTRIBUTES = ("age", "tenure", "salary")

AGE_GROUPS = Bands(
    ("<=25", "26-35", "36-45", "46-55", "56-65", "65+"), (25, 35, 45, 55, 65), above=0
)
TENURE_GROUPS = Bands(("<=1", "2-3", "4-5", "6-10", "10+"), (1, 3, 5, 10))
SALARY_BANDS = ("LOW", "MEDIUM", "HIGH", "VERY_HIGH")


def normalize_feed(feed_df: DataFrame) -> DataFrame:
    """Rename feed columns to match the dimension and parse their values. Missing attributes are null."""
    renamed_df = normalise_column_names(feed_df)
    if not set(ALIASES["customer_id"]) & set(renamed_df.columns):
        raise MissingInputError(
            f"the feed has none of: {', '.join(ALIASES['customer_id'])}"
        )
    cleaned_df = clean_text(
        resolve_aliases(renamed_df, ALIASES).select(LINE_NO, *ALIASES), list(ALIASES)
    )
    return with_expressions(
        cleaned_df,
        customer_id=without_point_zero("customer_id"),
        **{name: read_number(name) for name in NUMERIC_ATTRIBUTES},
    )


def get_latest_updates(feed_df: DataFrame) -> DataFrame:
    """Return each customer's last row with its bands. Salary quartiles are computed over the whole feed."""
    salary_edges = exact_quantiles(feed_df, ["salary"], QUARTILES)["salary"]
    attributes = [name for name in ALIASES if name != "customer_id"]
    return with_expressions(
        last_row_per_key(
            feed_df.filter("customer_id IS NOT NULL"),
            ["customer_id"],
            [LINE_NO],
            attributes,
        ),
        age_group=AGE_GROUPS.label("age"),
        tenure_group=TENURE_GROUPS.label("tenure"),
        salary_band=Bands(SALARY_BANDS, [edge or 0.0 for edge in salary_edges]).label(
            "salary"
        ),
    )


def _prepare_dimension(delivery: Delivery, store: Store) -> None:
    """Import the delivered dimension and widen a legacy integer `tenure`, which would truncate fractional years."""
    adopt_customers(delivery, store)
    customer_table = store.table(DIM_CUSTOMER.name)
    if customer_table.exists() and ("tenure", "int") in customer_table.read().dtypes:
        customer_table.replace(
            with_expressions(customer_table.read(), tenure="double(tenure)")
        )


def run_customer_feed_load(delivery: Delivery, store: Store) -> DataFrame:
    """Upsert the delivered customer feed into the dimension. Rows without a customer ID are rejected."""
    with RunLog(store).run("customer_feed_load") as counts:
        feed_df = materialize(normalize_feed(delivery.read("customer_feed")))
        count_exprs = to_aliased_columns(
            rows="count(*)",
            identified="count(customer_id)",
            customers="count(DISTINCT customer_id)",
        )
        updates_df, feed_stats, _ = run_concurrently(
            lambda: get_latest_updates(feed_df),
            lambda: feed_df.agg(*count_exprs).first(),
            lambda: _prepare_dimension(delivery, store),
        )
        counts.rows_extracted, counts.rows_transformed = (
            feed_stats.rows,
            feed_stats.identified,
        )
        counts.rows_loaded, counts.rows_rejected = (
            feed_stats.customers,
            feed_stats.rows - feed_stats.identified,
        )
        return merge_dimension(store, DIM_CUSTOMER, updates_df)
