"""Pipeline outputs for a single delivery folder. Intermediate tables are written to scratch space."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenura.operators.concurrency import run_concurrently
from tenura.plans import accounts, clean, holdings, modelling, snapshot, staging, target
from tenura.plans.labels import CodeBook, compute_label_coverage
from tenura.settings import DEFAULTS
from tenura.sources.delivery import Delivery
from tenura.sources.schemas import BRANCHES, REFERENCE_TABLES
from tenura.sources.scratch import materialize
from tenura.sources.store import Store

BACKTEST_YEARS = 5
BACKTEST_HORIZONS = (6, 12)


def _load_staged_rows(
    spark: SparkSession, folder: str, fields: Sequence[str]
) -> DataFrame:
    return staging.stage_rows(Delivery(spark, folder).export(fields))


def _load_clean_rows(
    spark: SparkSession, folder: str, fields: Sequence[str]
) -> DataFrame:
    return snapshot.customer_rows(Delivery(spark, folder).export(), fields)


def store_with_target(spark: SparkSession, folder: str) -> Store:
    """Run the staging and target jobs in a scratch store and return the store."""
    store = Store.scratch(spark)
    staging.run_staging(Delivery(spark, folder), store)
    target.run_target(store)
    return store


def _store_with_snapshot(spark: SparkSession, folder: str) -> Store:
    store = Store.scratch(spark)
    clean.run_clean_export(Delivery(spark, folder), store)
    snapshot.run_snapshot(store)
    return store


def _load_target_accounts(spark: SparkSession, folder: str) -> DataFrame:
    staged_df = _load_staged_rows(spark, folder, target.TARGET_FIELDS)
    return accounts.account_rows(staged_df, target.ACCOUNT_ATTRIBUTES)


def staging_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the staging table: deduplicate rows, cast values, validate dates and label codes."""
    return staging.run_staging(Delivery(spark, folder), Store.scratch(spark))


def staging_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Build an audit report counting the staged rows that each consistency rule nulled or flagged."""
    violations_df = staging.rule_violation_report(Delivery(spark, folder).export())
    return Store.scratch(spark).report("staging_journal").replace(violations_df)


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each reference table's label coverage of the staging table."""
    delivery = Delivery(spark, folder)
    fields = [table.export_field for table in REFERENCE_TABLES]
    deduplicated_df = staging.deduplicate_export(delivery.export(), fields)
    return compute_label_coverage(
        CodeBook(delivery).label(staging.stage_rows(deduplicated_df))
    )


def conversion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the dates and numbers lost when staging and the clean export parse raw strings."""
    delivery = Delivery(spark, folder)
    staging_report_df = staging.staging_conversions(delivery.export())
    return staging_report_df.unionByName(clean.clean_conversions(delivery.export()))


def mass_closure_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count account closures per day and flag mass closure days."""
    return accounts.closure_calendar(
        _load_staged_rows(spark, folder, accounts.ACCOUNT_FIELDS)
    )


def missingness_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Report account attributes whose missingness leaks closure; models must exclude them."""
    staged_df = _load_staged_rows(
        spark, folder, accounts.ACCOUNT_FIELDS + accounts.ERASED_ON_CLOSING
    )
    return accounts.missingness_by_closing_year(staged_df)


def churn_target(spark: SparkSession, folder: str) -> DataFrame:
    """Label customers active on the reference date by whether they churned within the horizon."""
    return (
        store_with_target(spark, folder)
        .table(target.TARGET_TABLE)
        .read()
        .select(*target.TARGET_COLUMNS)
    )


def churn_target_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each labelling rule keeps or excludes, and whether the churn rate is plausible."""
    accounts_df = _load_target_accounts(spark, folder)
    report_df = materialize(
        target.construction_report(accounts_df, target.customer_histories(accounts_df))
    )
    Store.scratch(spark).write_reports(
        target_construction=target.unpivot_report(report_df)
    )
    return report_df


def churn_target_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the stability of the target's size and churn rate over five year ends and two horizons."""
    reference_year = DEFAULTS.reference_date.year
    windows = [
        target.ChurnWindow(date(reference_year - year_offset, 12, 31), horizon_months)
        for year_offset in reversed(range(BACKTEST_YEARS))
        for horizon_months in BACKTEST_HORIZONS
    ]
    accounts_df = _load_target_accounts(spark, folder)
    return target.backtest(target.customer_histories(accounts_df), windows)


def churn_rate_by_nature(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the churn rate for each customer type with a sufficient sample size."""
    return target.churn_rate_by_customer_type(
        target.target_from_export(Delivery(spark, folder).export())
    )


def modelling_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the label and eighteen features as of the reference date, checking for leakage."""
    return modelling.run_modelling(store_with_target(spark, folder))


def modelling_dataset_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Build and validate the modelling table, then return its class distribution."""
    store = store_with_target(spark, folder)
    modelling.run_modelling(store)
    return modelling.validate_modelling(store)


def account_portfolio_at_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Return each target customer's account holdings as of the reference date."""
    delivery = Delivery(spark, folder)
    staged_df = staging.stage_rows(delivery.export(holdings.ACCOUNT_HOLDING_FIELDS))
    return holdings.account_holdings(staged_df, CodeBook(delivery, [BRANCHES]))


def product_holding_at_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Return each target customer's product and product line holdings as of the reference date."""
    return holdings.product_holdings(
        _load_staged_rows(spark, folder, holdings.PRODUCT_HOLDING_FIELDS)
    )


def holding_leakage_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Report the higher missing rates among churners that make holding features unsafe for models."""
    staged_accounts_df = _load_staged_rows(
        spark, folder, holdings.ACCOUNT_HOLDING_FIELDS
    )
    staged_products_df = _load_staged_rows(
        spark, folder, holdings.PRODUCT_HOLDING_FIELDS
    )
    population, zone_lookup = run_concurrently(
        lambda: holdings.Population.of(staged_accounts_df),
        lambda: CodeBook(Delivery(spark, folder), [BRANCHES]),
    )
    account_holdings_df = holdings.account_holdings(
        staged_accounts_df, zone_lookup, population=population
    )
    product_holdings_df = holdings.product_holdings(
        staged_products_df, population=population
    )
    return holdings.measure_missingness_leakage(
        population.target, account_holdings_df, product_holdings_df
    )


def clean_export(spark: SparkSession, folder: str) -> DataFrame:
    """Build the imputed, deduplicated export used for the snapshot features."""
    return clean.run_clean_export(Delivery(spark, folder), Store.scratch(spark))


def missing_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Report each field's missing values before and after imputation in the clean export."""
    return clean.build_imputation_report(Delivery(spark, folder).export())


def snapshot_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's age, tenure, origin and segment as of the extraction date."""
    return snapshot.demographics(
        _load_clean_rows(spark, folder, snapshot.DEMOGRAPHIC_FIELDS)
    )


def snapshot_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's account counts and balances as of the extraction date."""
    return snapshot.account_portfolios(
        _load_clean_rows(spark, folder, snapshot.PORTFOLIO_FIELDS)
    )


def snapshot_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's salary and balance bands, flagging high-value customers."""
    profiles_df = snapshot.financial_profiles(
        _load_clean_rows(spark, folder, snapshot.FINANCIAL_FIELDS)
    )
    return profiles_df.select("customer_no", *snapshot.FINANCIAL_COLUMNS)


def snapshot_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's product counts and loan, savings, deposit and current account flags."""
    return snapshot.product_ownership(
        _load_clean_rows(spark, folder, snapshot.PRODUCT_TEXT_FIELDS)
    )


def snapshot_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's compliance risk and whether their review is overdue or due soon."""
    return snapshot.compliance(
        _load_clean_rows(spark, folder, snapshot.COMPLIANCE_FIELDS)
    )


def snapshot_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's most frequent branch, industry, line of business and currency."""
    records_df = snapshot.customer_records(
        Delivery(spark, folder), snapshot.RELATIONSHIP_CODES
    )
    return snapshot.relationships(records_df)


def customer_snapshot_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return all snapshot features, one row per customer."""
    return _store_with_snapshot(spark, folder).table(snapshot.SNAPSHOT_TABLE).read()


def status_churn_target(spark: SparkSession, folder: str) -> DataFrame:
    """Label closed customers with no active account. For descriptive use only, never for training."""
    labelled_df = snapshot.run_status_target(_store_with_snapshot(spark, folder))
    return labelled_df.select("customer_no", *snapshot.STATUS_COLUMNS)
