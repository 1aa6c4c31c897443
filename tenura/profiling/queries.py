"""Profiling queries for one delivery folder. Any reports are written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from tenura.plans.modelling import modelling_from_export
from tenura.plans.queries import customer_snapshot_features
from tenura.plans.staging import deduplicate_export, stage_rows
from tenura.profiling import distributions, grain, quality
from tenura.sources.delivery import Delivery
from tenura.sources.schemas import ALL_DATES, EXPORT_FIELDS, NUMBERS
from tenura.sources.store import Store

MAIN_CATEGORIES = (
    "account_status",
    "product_status",
    "partyclass",
    "nationality",
    "residence",
    "marital_status",
    "nature_client",
    "score_kyc",
    "currency",
)
PERCENT_POINTS = (1, 25, 50, 75, 99)


def dataset_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Report size, missing values and duplicate rows for the export and each reference table."""
    return quality.run_inventory(Delivery(spark, folder), Store.scratch(spark))


def quality_assessment(spark: SparkSession, folder: str) -> DataFrame:
    """Score the export out of 100 on missing values, duplicates, invalid dates and outliers."""
    return quality.run_quality_assessment(Delivery(spark, folder), Store.scratch(spark))


def export_grain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows and accounts with multiple owners or statuses."""
    return grain.audit_grain(Delivery(spark, folder).export())


def key_multiplicity_top(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 customers and top 20 accounts by export row count."""
    return grain.most_frequent_keys(
        Delivery(spark, folder).export(), ["customer_no", "account_no"]
    )


def raw_date_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count negative, pre-1900 and future values in the raw date fields, before date parsing."""
    return distributions.profile_raw_dates(Delivery(spark, folder).export(), ALL_DATES)


def staged_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the range and null count of each date field after staging has parsed and validated it."""
    staged = stage_rows(deduplicate_export(Delivery(spark, folder).export(), ALL_DATES))
    return distributions.date_ranges(staged, ALL_DATES)


def numeric_outlier_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics and outlier counts for salary, balance and amount."""
    return distributions.outlier_profile(
        Delivery(spark, folder).export(), quality.MONEY_FIELDS
    )


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of the export's numeric fields, with bounded rank error."""
    return distributions.approximate_quantiles(
        Delivery(spark, folder).export(), NUMBERS, PERCENT_POINTS
    )
