"""Customer features as of the extraction date, built from the clean export, and the status label.

Each feature group aggregates to one row per customer, so the groups join one-to-one. Only the `main_`
columns of `relationships` depend on row counts; all other columns are unaffected by duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenura.functions.banding import Bands
from tenura.functions.dates import rounded_years_between
from tenura.functions.expressions import (
    with_expressions,
    flag,
    literal,
    to_aliased_columns,
    is_in,
)
from tenura.functions.numbers import is_finite, zero_if_null, ratio
from tenura.functions.text import contains_any, null_if_in
from tenura.operators.checks import assert_rows, unique_key_violations
from tenura.operators.cleaning import break_codegen, map_columns, normalise_ids
from tenura.operators.concurrency import run_concurrently
from tenura.operators.grouping import (
    count_distinct_codes,
    compute_modes,
    first_non_null,
)
from tenura.operators.joins import join_one_to_one, apply_bloom_filter
from tenura.plans.clean import (
    CLEAN_TABLE,
    NOT_APPLICABLE,
    UNKNOWN,
    clean_records,
    impute_missing_values,
    median_salary,
)
from tenura.plans.features import HIGH_RISK_KYC, HOME_COUNTRY
from tenura.plans.modelling import class_distribution
from tenura.settings import DEFAULTS, Settings
from tenura.sources.delivery import Delivery, select_fields
from tenura.sources.schemas import LINE_NO
from tenura.sources.scratch import materialize
from tenura.sources.store import Store

SNAPSHOT_TABLE = "customer_snapshot_features"

AGE_GROUPS = Bands(
    ("18-25", "26-35", "36-45", "46-55", "56-65", "65+"),
    (25, 35, 45, 55, 65),
    above=0,
    at_most=120,
)
SALARY_LEVELS = Bands(
    ("NO_POSITIVE_SALARY", "LOW", "MEDIUM", "HIGH", "VERY_HIGH"),
    (0, 1_000, 3_000, 10_000),
)
BALANCE_LEVELS = Bands(
    ("ZERO", "LOW_POSITIVE", "MEDIUM", "HIGH", "VERY_HIGH"), (0, 1_000, 10_000, 100_000)
)
REVIEW_STATES = Bands(
    (
        "OVERDUE",
        "DUE_WITHIN_30_DAYS",
        "DUE_WITHIN_90_DAYS",
        "DUE_WITHIN_ONE_YEAR",
        "PLANNED_LATER",
    ),
    (-1, 30, 90, 365),
)
HIGH_VALUE_SALARY = 5_000
HIGH_VALUE_BALANCE = 100_000
VERY_HIGH_RISK_KYC = ("H2", "H3")

PRODUCT_TEXT_FIELDS = (
    "product",
    "product_group",
    "product_line",
    "account_type_desc",
    "accountnature",
)
# Maps each ownership flag to the keywords that set it when found in a row's product text fields.
PRODUCT_KEYWORDS = {
    "has_loan": ("CREDIT", "CRD", "LOAN", "LENDING", "AVANCE"),
    "has_savings": ("EPARGNE", "SAVING"),
    "has_deposit": ("DEPOT", "DEPOSIT", "PLACEMENT"),
    "has_current_account": ("COMPTE COURANT", "CURRENT.ACCT", "CUR.ACCT"),
}
RELATIONSHIP_CODES = ("branch", "industry", "lob", "currency")
# Sentinel values that represent a missing code.
PLACEHOLDERS = (UNKNOWN, NOT_APPLICABLE, "<NA>")

# The clean export fields that each feature group requires, in addition to the customer number.
DEMOGRAPHIC_FIELDS = (
    "date_of_birth",
    "cust_opening_date",
    "nationality",
    "residence",
    "partyclass",
    "marital_status",
)
COMPLIANCE_FIELDS = (
    "score_kyc",
    "completed_file",
    "last_review_date",
    "next__review_date",
)
PORTFOLIO_FIELDS = ("account_no", "account_status", "account_category", "acct_balance")
FINANCIAL_FIELDS = (*PORTFOLIO_FIELDS, "salary")
SNAPSHOT_FIELDS = (
    DEMOGRAPHIC_FIELDS
    + COMPLIANCE_FIELDS
    + FINANCIAL_FIELDS
    + PRODUCT_TEXT_FIELDS
    + RELATIONSHIP_CODES
)

FINANCIAL_COLUMNS = (
    "salary",
    "total_balance",
    "min_balance",
    "has_positive_salary",
    "has_positive_balance",
    "has_negative_balance",
    "has_zero_total_balance",
    "high_value_customer",
    "salary_level",
    "balance_level",
    "balance_to_salary_ratio",
)
STATUS_COLUMNS = ("account_status", "has_active_account", "target_churn")


def _drop_null_customers(rows: DataFrame) -> DataFrame:
    return rows.filter("customer_no IS NOT NULL")


def customer_rows(export: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return clean rows for features unaffected by duplicates, skipping the cost of deduplication."""
    salary = median_salary(export) if "salary" in fields else None
    return impute_missing_values(
        select_fields(export, ["customer_no", *fields]), salary
    )


def customer_records(delivery: Delivery, fields: Sequence[str]) -> DataFrame:
    """Select fields from the clean, deduplicated export for features that depend on row counts."""
    salary = median_salary(delivery.export())
    return clean_records(delivery.export(), salary, ["customer_no", *fields])


def account_portfolios(rows: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Aggregate account counts and balances per customer, with zeros for customers without accounts.

    Product rows are first aggregated to account level to avoid double-counting balances. The `carried`
    fields are passed through from the customer's first row.
    """
    has_account = "account_no IS NOT NULL"
    accounts_df = (
        _drop_null_customers(rows)
        .groupBy("customer_no", "account_no")
        .agg(
            *to_aliased_columns(
                active=f"{has_account} AND count_if(account_status = 'Active') > 0",
                closed=f"{has_account} AND count_if(account_status = 'Closed') > 0",
                balance=f"if({has_account}, {first_non_null('acct_balance', LINE_NO)}, NULL)",
                category=f"if({has_account}, {first_non_null('account_category', LINE_NO)}, NULL)",
                first_line=f"min({LINE_NO})",
                **{name: f"min_by({name}, {LINE_NO})" for name in carried},
            )
        )
    )
    totals_df = accounts_df.groupBy("customer_no").agg(
        *to_aliased_columns(
            nb_accounts="count(account_no)",
            active_accounts="count_if(active)",
            closed_accounts="count_if(closed AND NOT active)",
            total_balance=zero_if_null("sum(balance)"),
            avg_balance=zero_if_null("avg(balance)"),
            max_balance=zero_if_null("max(balance)"),
            min_balance=zero_if_null("min(balance)"),
            account_diversity="count(DISTINCT category)",
            **{name: f"min_by({name}, first_line)" for name in carried},
        )
    )
    validated_df = assert_rows(
        totals_df,
        "active_accounts + closed_accounts <= nb_accounts",
        "active and closed accounts exceed all accounts",
    )
    return with_expressions(
        validated_df,
        has_multiple_accounts=flag("nb_accounts > 1"),
        has_active_account=flag("active_accounts > 0"),
        has_closed_account=flag("closed_accounts > 0"),
        active_account_ratio=zero_if_null(ratio("active_accounts", "nb_accounts")),
    )


def product_ownership(rows: DataFrame) -> DataFrame:
    """Compute each customer's product counts and ownership flags from the product text fields."""
    uppercased_df = map_columns(
        _drop_null_customers(rows), PRODUCT_TEXT_FIELDS, lambda name: f"upper({name})"
    )
    product_text_df = with_expressions(
        uppercased_df, text=f"concat_ws(' ', {', '.join(PRODUCT_TEXT_FIELDS)})"
    )
    flagged_df = with_expressions(
        product_text_df,
        **{
            name: flag(contains_any("text", keywords))
            for name, keywords in PRODUCT_KEYWORDS.items()
        },
    )

    def count_distinct(name: str) -> str:
        return count_distinct_codes(null_if_in(name, (NOT_APPLICABLE,)))

    count_exprs = {
        "nb_products": count_distinct("product"),
        "nb_product_groups": count_distinct("product_group"),
        "nb_product_lines": count_distinct("product_line"),
    }
    flag_exprs = {name: f"max({name})" for name in PRODUCT_KEYWORDS}
    agg_columns = to_aliased_columns(
        **count_exprs, product_diversity=" + ".join(count_exprs.values()), **flag_exprs
    )
    return flagged_df.groupBy("customer_no").agg(*agg_columns)


def main_codes(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the mode (UNKNOWN if there is none) and distinct count of each code field per customer."""
    codes_df = map_columns(
        _drop_null_customers(rows), fields, lambda name: null_if_in(name, PLACEHOLDERS)
    )
    mode_columns = [f"main_{name}" for name in fields]
    modes_df = compute_modes(codes_df, "customer_no", fields)
    return map_columns(
        modes_df, mode_columns, lambda name: f"coalesce({name}, {literal(UNKNOWN)})"
    )


def main_branches(export: DataFrame, salary: float | None) -> DataFrame:
    """Compute `main_codes` for the clean export's branches directly from the raw export.

    Duplicates only affect customers with multiple branches. Deduplicating full records costs far more than
    comparing codes, so it is skipped for customers whose minimum and maximum branch codes are equal.
    """
    branches_df = impute_missing_values(
        select_fields(export, ["customer_no", "branch"]), salary
    )
    code = null_if_in("branch", PLACEHOLDERS)
    agg_columns = to_aliased_columns(
        main_branch=f"coalesce(min({code}), {literal(UNKNOWN)})",
        contested=f"NOT min({code}) <=> max({code})",
    )
    summary_df = _drop_null_customers(
        materialize(branches_df.groupBy("customer_no").agg(*agg_columns))
    )
    keyed_df = normalise_ids(with_expressions(export, owner="customer_no"), ["owner"])
    candidates_df = apply_bloom_filter(
        keyed_df,
        summary_df.filter("contested").selectExpr("customer_no AS owner"),
        "owner",
    )
    deduplicated_df = clean_records(
        break_codegen(candidates_df.drop("owner")), salary, ["customer_no", "branch"]
    )
    multi_branch_df = materialize(
        main_codes(deduplicated_df, ["branch"]).filter("distinct_branch > 1")
    )
    has_known_branch = flag(f"main_branch != {literal(UNKNOWN)}")
    return with_expressions(
        summary_df.filter("NOT contested").drop("contested"),
        distinct_branch=has_known_branch,
    ).union(multi_branch_df)


def relationships(rows: DataFrame) -> DataFrame:
    """Return each customer's main branch, industry, line of business and currency, with distinct counts."""
    return main_codes(rows, RELATIONSHIP_CODES).selectExpr(
        "customer_no",
        "distinct_branch AS nb_branches",
        "distinct_industry AS nb_industries",
        "distinct_lob AS nb_lob",
        "distinct_currency AS nb_currencies",
        *(f"main_{name}" for name in RELATIONSHIP_CODES),
        f"{flag('distinct_branch > 1')} AS is_multi_branch",
        f"{flag('distinct_currency > 1')} AS is_multi_currency",
    )


def _derive_from_first_values(
    rows: DataFrame, fields: Sequence[str], expressions: dict[str, str]
) -> DataFrame:
    """Derive columns from each customer's first non-null value of every field."""
    first_value_columns = to_aliased_columns(
        **{name: first_non_null(name, LINE_NO) for name in fields}
    )
    customers_df = (
        _drop_null_customers(rows).groupBy("customer_no").agg(*first_value_columns)
    )
    return customers_df.select("customer_no", *to_aliased_columns(**expressions))


def _demographic_columns(settings: Settings) -> dict[str, str]:
    extraction_date = literal(settings.extraction_date)
    home_country = literal(HOME_COUNTRY)
    age = rounded_years_between("date_of_birth", extraction_date, decimals=0)
    return {
        "age": age,
        "age_group": AGE_GROUPS.label(age),
        "customer_tenure_years": rounded_years_between(
            "cust_opening_date", extraction_date, decimals=1
        ),
        "is_tunisian": flag(f"nationality = {home_country}"),
        "is_resident": flag(f"residence = {home_country}"),
        "customer_segment": "partyclass",
        "marital_status_group": "marital_status",
    }


def _compliance_columns(settings: Settings) -> dict[str, str]:
    extraction_date = literal(settings.extraction_date)
    risk_level = "upper(score_kyc)"
    days_to_review = f"datediff(next__review_date, {extraction_date})"
    return {
        "kyc_risk_level": risk_level,
        "file_completed_flag": flag("upper(completed_file) = 'YES'"),
        "low_kyc_risk": flag(f"{risk_level} = 'LR'"),
        "medium_kyc_risk": flag(f"{risk_level} = 'MR'"),
        "high_kyc_risk": flag(is_in(risk_level, HIGH_RISK_KYC)),
        "very_high_kyc_risk": flag(is_in(risk_level, VERY_HIGH_RISK_KYC)),
        "days_since_last_review": f"datediff({extraction_date}, last_review_date)",
        "days_to_next_review": days_to_review,
        "review_overdue": flag(f"{days_to_review} < 0"),
        "has_review_history": flag("last_review_date IS NOT NULL"),
        "has_next_review_date": flag("next__review_date IS NOT NULL"),
        "review_status": f"coalesce({REVIEW_STATES.label(days_to_review)}, {literal(UNKNOWN)})",
    }


def demographics(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each customer's age, tenure, nationality, residence and segment as of the extraction date."""
    return _derive_from_first_values(
        rows, DEMOGRAPHIC_FIELDS, _demographic_columns(settings)
    )


def compliance(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each customer's compliance risk flags and next review status."""
    return _derive_from_first_values(
        rows, COMPLIANCE_FIELDS, _compliance_columns(settings)
    )


def financial_profiles(rows: DataFrame) -> DataFrame:
    """Return each customer's portfolio and first account status, with salary and balance bands."""
    portfolios_df = account_portfolios(rows, carried=["salary", "account_status"])
    balance_to_salary = ratio("total_balance", "salary")
    return with_expressions(
        with_expressions(portfolios_df, salary=zero_if_null("salary")),
        has_positive_salary=flag("salary > 0"),
        has_positive_balance=flag("total_balance > 0"),
        has_negative_balance=flag("min_balance < 0"),
        has_zero_total_balance=flag("total_balance = 0"),
        high_value_customer=flag(
            f"salary > {HIGH_VALUE_SALARY} OR total_balance > {HIGH_VALUE_BALANCE}"
        ),
        salary_level=SALARY_LEVELS.label("salary"),
        balance_level=f"if(total_balance < 0, 'NEGATIVE', {BALANCE_LEVELS.label('total_balance')})",
        balance_to_salary_ratio=f"if(salary > 0 AND {is_finite(balance_to_salary)}, {balance_to_salary}, 0)",
    )


def snapshot_features(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per customer with all features as of the extraction date."""
    customer_exprs = _demographic_columns(settings) | _compliance_columns(settings)
    return join_one_to_one(
        "customer_no",
        _derive_from_first_values(
            rows, DEMOGRAPHIC_FIELDS + COMPLIANCE_FIELDS, customer_exprs
        ),
        financial_profiles(rows),
        product_ownership(rows),
        relationships(rows),
    )


def add_status_label(features: DataFrame) -> DataFrame:
    """Label customers as churned if their status is closed and they have no active account.

    The label is derived from the features and describes past churn, so it must not be used for
    training (target leakage).
    """
    is_churned = "account_status = 'Closed' AND has_active_account = 0"
    return with_expressions(features, target_churn=flag(is_churned))


def run_snapshot(store: Store, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the snapshot features from the stored clean export and overwrite the snapshot table."""
    return store.table(SNAPSHOT_TABLE).replace(
        snapshot_features(store.table(CLEAN_TABLE).read(), settings)
    )


def run_status_target(store: Store) -> DataFrame:
    """Export the stored features with the status label, and report key violations and class distribution."""
    labelled_df = add_status_label(store.table(SNAPSHOT_TABLE).read())
    run_concurrently(
        lambda: store.csv("status_churn_dataset", compressed=True).replace(labelled_df),
        lambda: store.write_reports(
            status_target_key=unique_key_violations(labelled_df, ["customer_no"]),
            status_target_classes=class_distribution(labelled_df, "target_churn"),
        ),
    )
    return labelled_df
