"""Account and product holdings of target customers as of the reference date.

These features are descriptive only and must be excluded from the models: the core system erases
their source fields when an account closes. `measure_missingness_leakage` quantifies the leakage.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tenura.functions.expressions import (
    with_expressions,
    is_true,
    literal,
    to_aliased_columns,
)
from tenura.functions.numbers import percent
from tenura.operators.grouping import compute_modes
from tenura.operators.joins import join_one_to_one, salted_semi_join
from tenura.operators.summaries import summary_rows
from tenura.plans.accounts import account_rows
from tenura.plans.labels import CodeBook
from tenura.plans.target import (
    ACCOUNT_ATTRIBUTES,
    TARGET_FIELDS,
    customer_histories,
    label_customers,
    opened_by,
)
from tenura.settings import DEFAULTS, Settings
from tenura.sources.scratch import materialize

ACCOUNT_CODES = ("account_category", "currency", "branch")
HOLDING_ATTRIBUTES = (*ACCOUNT_CODES, "acct_balance")
# Export fields required by the account and product holdings views.
ACCOUNT_HOLDING_FIELDS = (*TARGET_FIELDS, *HOLDING_ATTRIBUTES)
PRODUCT_HOLDING_FIELDS = (*TARGET_FIELDS, "product", "product_line", "startdate")

PRODUCT_COUNTS = {"nb_produits": "product", "nb_lignes_produit": "product_line"}
# Maps each ownership flag to its product line.
PRODUCT_LINES = {
    "has_credit": "LENDING",
    "has_depot": "DEPOSITS",
    "has_compte_courant": "ACCOUNTS",
    "has_coffre": "SAFE.DEPOSIT.BOX",
}
# Per-feature predicate that is true when the source field is missing on all of a customer's accounts.
MISSING_CONDITIONS = {
    "solde_total": "solde_total IS NULL",
    "anciennete_compte_jours": "anciennete_compte_jours IS NULL",
    "agence_principale": "agence_principale IS NULL",
    "zone": "zone IS NULL",
    "nb_categories_compte": "nb_categories_compte = 0",
    "nb_devises": "nb_devises = 0",
    "nb_produits": "nb_produits = 0",
    "nb_lignes_produit": "nb_lignes_produit = 0",
}


class Population(NamedTuple):
    """All accounts and the labelled target customers, reusable across views."""

    accounts: DataFrame
    target: DataFrame

    @classmethod
    def of(
        cls,
        staged_df: DataFrame,
        settings: Settings = DEFAULTS,
        attributes: Sequence[str] = HOLDING_ATTRIBUTES,
    ) -> "Population":
        """Build and materialize the accounts, with the given attributes, and the customer churn labels."""
        accounts_df = materialize(
            account_rows(staged_df, (*ACCOUNT_ATTRIBUTES, *attributes))
        )
        labelled_df = label_customers(
            customer_histories(accounts_df, settings), settings
        )
        return cls(accounts_df, materialize(labelled_df.select("customer_no", "churn")))


def account_holdings(
    staged_df: DataFrame,
    zone_lookup: CodeBook,
    settings: Settings = DEFAULTS,
    population: Population | None = None,
) -> DataFrame:
    """Compute account counts, balances, account age and main branch per target customer.

    Balances stay null when all are missing, because an erased balance does not mean zero.
    """
    reference_date_sql = literal(settings.reference_date)
    accounts_df, target_df = population or Population.of(staged_df, settings)
    held_accounts_df = accounts_df.filter(opened_by(settings.reference_date))
    totals_df = held_accounts_df.groupBy("customer_no").agg(
        *to_aliased_columns(
            nb_comptes="count(*)",
            nb_ouverts_a_t=f"count_if(coalesce(acct_close_date > {reference_date_sql}, true))",
            solde_total="sum(acct_balance)",
            solde_moyen="avg(acct_balance)",
            solde_min="min(acct_balance)",
            solde_max="max(acct_balance)",
            first_opening="min(acct_opening_date)",
        )
    )
    modes_df = compute_modes(
        zone_lookup.label(held_accounts_df), "customer_no", [*ACCOUNT_CODES, "lib_zone"]
    )
    return join_one_to_one(
        "customer_no", target_df.select("customer_no"), totals_df, modes_df
    ).selectExpr(
        "customer_no",
        "nb_comptes",
        "nb_ouverts_a_t",
        "distinct_account_category AS nb_categories_compte",
        "distinct_currency AS nb_devises",
        "distinct_branch AS nb_agences",
        "distinct_currency > 1 AS multi_devise",
        "solde_total",
        "solde_moyen",
        "solde_min",
        "solde_max",
        "solde_min IS NOT NULL AS has_solde",
        f"{is_true('solde_min < 0')} AS solde_negatif",
        f"datediff({reference_date_sql}, first_opening) AS anciennete_compte_jours",
        "main_branch AS agence_principale",
        "main_lib_zone AS zone",
    )


def product_holdings(
    staged_df: DataFrame,
    settings: Settings = DEFAULTS,
    population: Population | None = None,
) -> DataFrame:
    """Aggregate each target customer's products that started on a held account by the reference date."""
    accounts_df, target_df = population or Population.of(
        staged_df, settings, attributes=()
    )
    customers_df = target_df.select("customer_no")
    opened_accounts_df = accounts_df.filter(opened_by(settings.reference_date))
    held_df = salted_semi_join(
        opened_accounts_df, customers_df, "customer_no", "account_no"
    ).select("account_no")
    # Deduplicate before the join to limit skew from accounts with very many rows.
    started_df = (
        staged_df.filter(
            f"coalesce(startdate <= {literal(settings.reference_date)}, true)"
        )
        .select("customer_no", "account_no", "product", "product_line")
        .distinct()
    )
    counts = {
        name: f"count(DISTINCT {field})" for name, field in PRODUCT_COUNTS.items()
    }
    flags = {
        name: f"any(product_line = {literal(product_line)})"
        for name, product_line in PRODUCT_LINES.items()
    }
    products_df = (
        started_df.join(held_df, "account_no")
        .groupBy("customer_no")
        .agg(*to_aliased_columns(**counts, **flags))
    )
    defaults = dict.fromkeys(counts, 0) | dict.fromkeys(flags, False)
    return join_one_to_one("customer_no", customers_df, products_df).fillna(defaults)


def measure_missingness_leakage(
    target_df: DataFrame, accounts_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Compare each holding feature's missing rate between churners and non-churners."""
    customers_df = join_one_to_one(
        "customer_no",
        target_df.select("customer_no", "churn"),
        accounts_df,
        products_df,
    )

    def missing_pct_expr(condition: str, churn: int) -> str:
        return percent(
            f"count_if({condition} AND churn = {churn})", f"count_if(churn = {churn})"
        )

    row_exprs = (
        {
            "feature": literal(feature),
            "blank_customers": f"count_if({condition})",
            "churner_blank_pct": missing_pct_expr(condition, 1),
            "other_blank_pct": missing_pct_expr(condition, 0),
        }
        for feature, condition in MISSING_CONDITIONS.items()
    )
    return with_expressions(
        summary_rows(customers_df, row_exprs),
        gap_points="churner_blank_pct - other_blank_pct",
    )
