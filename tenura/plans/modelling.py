"""Build the modelling table: the churn label and customer features as of the reference date.

Balances, currencies, branches and products are excluded. The core system erases them when an
account closes, so their missingness would leak the label; `holdings` builds them for reporting.
"""

from datetime import date

from pyspark.sql import DataFrame

from tenura.errors import DataCheckError
from tenura.functions.banding import Bands
from tenura.functions.dates import rounded_years_between
from tenura.functions.expressions import (
    with_expressions,
    if_else,
    is_true,
    literal,
    to_aliased_columns,
    is_in,
)
from tenura.functions.numbers import percent
from tenura.operators.checks import (
    assert_rows,
    validate_and_count_classes,
    forbid_columns,
)
from tenura.operators.concurrency import run_concurrently
from tenura.operators.grouping import first_non_null
from tenura.operators.joins import hint_shuffle_join
from tenura.plans.features import FEATURES, HIGH_RISK_KYC, HOME_COUNTRY
from tenura.plans.leakage import FORBIDDEN_COLUMNS, guard_against_leakage
from tenura.plans.staging import MAX_AGE, MIN_AGE, STAGING_TABLE, stage_rows
from tenura.plans.target import TARGET_TABLE, target_from_export
from tenura.settings import DEFAULTS, Settings
from tenura.sources.delivery import select_fields
from tenura.sources.schemas import LINE_NO
from tenura.sources.store import Store

MODELLING_TABLE = "modelling_dataset"

# Staged columns that describe the customer rather than an account.
PROFILE_ATTRIBUTES = (
    "date_of_birth",
    "cust_opening_date",
    "salary",
    "nationality",
    "residence",
    "marital_status",
    "nature_client",
    "partyclass",
    "completed_file",
    "score_kyc",
    "last_review_date",
    "next__review_date",
)
# Individuals, companies and professionals; all other customer types map to AUTRE.
CUSTOMER_TYPES = ("PPH", "PM", "PRO")
AGE_BANDS = Bands(
    ("15-25", "26-35", "36-50", "51-65", "65+"),
    (25, 35, 50, 65),
    at_least=MIN_AGE,
    at_most=MAX_AGE,
)


def customer_profiles(staged_df: DataFrame) -> DataFrame:
    """Take the first non-null value of each attribute per customer, since their rows can conflict."""
    first_value_exprs = {
        name: first_non_null(name, LINE_NO) for name in PROFILE_ATTRIBUTES
    }
    return staged_df.groupBy("customer_no").agg(
        *to_aliased_columns(**first_value_exprs)
    )


def add_demographics(profiles_df: DataFrame, reference_date: date) -> DataFrame:
    """Add demographic features as of the reference date. Nulls are left for training to impute."""
    reference_date_sql = literal(reference_date)
    home_country_sql = literal(HOME_COUNTRY)
    demographics_df = with_expressions(
        profiles_df,
        age=rounded_years_between("date_of_birth", reference_date_sql, decimals=1),
        anciennete_client_annees=rounded_years_between(
            "cust_opening_date", reference_date_sql, decimals=1
        ),
        salaire="salary",
        has_salaire="salary IS NOT NULL",
        est_tunisien=is_true(f"nationality = {home_country_sql}"),
        est_resident=is_true(f"residence = {home_country_sql}"),
        situation_familiale="marital_status",
        type_client=f"if({is_in('nature_client', CUSTOMER_TYPES)}, nature_client, 'AUTRE')",
        segment="partyclass",
        dossier_complet=is_true("completed_file"),
    )
    return with_expressions(demographics_df, tranche_age=AGE_BANDS.label("age"))


def add_compliance(profiles_df: DataFrame, reference_date: date) -> DataFrame:
    """Add KYC risk and review features as of the reference date.

    A review after that date also updates the next review date, so both dates are then ignored.
    """
    reference_date_sql = literal(reference_date)
    is_reviewed = is_true(f"last_review_date <= {reference_date_sql}")
    return with_expressions(
        profiles_df,
        kyc_risque_eleve=is_true(is_in("score_kyc", HIGH_RISK_KYC)),
        a_historique_revue=is_reviewed,
        jours_depuis_revue=f"if({is_reviewed}, datediff({reference_date_sql}, last_review_date), NULL)",
        jours_avant_prochaine_revue=f"if({is_reviewed}, datediff(next__review_date, {reference_date_sql}), NULL)",
        revue_en_retard=is_true(
            f"{is_reviewed} AND next__review_date < {reference_date_sql}"
        ),
    )


def build_modelling(
    staged_df: DataFrame, target_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one row per target customer with the label and all features."""
    reference_date = settings.reference_date
    labels_df = assert_rows(
        target_df,
        f"reference_date = {literal(reference_date)}",
        f"the target was not built for {reference_date}",
    ).selectExpr("customer_no", "churn", "held_accounts AS nb_comptes")
    profiles_df = labels_df.join(
        hint_shuffle_join(customer_profiles(staged_df)), "customer_no", "left"
    )
    features_df = add_compliance(
        add_demographics(profiles_df, reference_date), reference_date
    )
    return features_df.selectExpr("customer_no", "churn", *FEATURES)


def stage_modelling_rows(
    export_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage only the raw export fields that `build_modelling` needs."""
    return stage_rows(
        select_fields(export_df, ["customer_no", *PROFILE_ATTRIBUTES]), settings
    )


def modelling_from_export(
    export_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the modelling dataset from the raw export in one plan, without intermediate tables."""
    target_df = target_from_export(export_df, settings)
    return build_modelling(
        stage_modelling_rows(export_df, settings), target_df, settings
    )


def run_modelling(store: Store, settings: Settings = DEFAULTS) -> DataFrame:
    """Overwrite the modelling table from the staging and target tables if the leakage check passes."""
    staged_df = store.table(STAGING_TABLE).read()
    target_df = store.table(TARGET_TABLE).read()
    modelling_df = build_modelling(staged_df, target_df, settings)
    return store.table(MODELLING_TABLE).replace(
        modelling_df, check=guard_against_leakage
    )


def class_distribution(customers_df: DataFrame, label_col: str) -> DataFrame:
    """Return the count and percentage of customers in each class."""
    class_counts_df = customers_df.groupBy(label_col).agg(
        *to_aliased_columns(
            class_label=if_else(f"{label_col} = 1", "Churn", "Non Churn"),
            customers="count(*)",
            distinct_customers="count(DISTINCT customer_no)",
        )
    )
    return with_expressions(
        class_counts_df, share_pct=percent("customers", "sum(customers) OVER ()")
    )


def validate_modelling(store: Store) -> DataFrame:
    """Validate the stored modelling table against the target table and return its class distribution."""
    modelling_df = store.table(MODELLING_TABLE).read()
    target_df = store.table(TARGET_TABLE).read()
    forbid_columns(modelling_df, FORBIDDEN_COLUMNS, "the modelling table")
    actual_counts, expected_counts = run_concurrently(
        lambda: validate_and_count_classes(
            modelling_df, "customer_no", "churn", "the modelling table"
        ),
        lambda: validate_and_count_classes(
            target_df, "customer_no", "churn", "the target table"
        ),
    )
    if actual_counts != expected_counts:
        raise DataCheckError(
            f"customers per class are {actual_counts}, but {expected_counts} in the target"
        )
    return class_distribution(modelling_df, "churn")
