"""Churn labels: whether each customer active on the reference date churns within the horizon.

A customer's churn date is the date of their last account closure. The bank also closes dormant
accounts in bulk. Customers affected by such a campaign who did not churn within the window are
indistinguishable from retained customers, so they are excluded.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.errors import DataCheckError
from tenura.functions.expressions import (
    Expressions,
    with_expressions,
    flag,
    is_true,
    literal,
    to_aliased_columns,
)
from tenura.functions.numbers import zero_if_null, percent
from tenura.operators.concurrency import run_concurrently
from tenura.operators.grouping import first_non_null
from tenura.operators.summaries import explode_rows, cross_join_all, summary_rows
from tenura.plans.accounts import ACCOUNT_FIELDS, account_rows, daily_closures
from tenura.plans.staging import STAGING_TABLE, stage_rows
from tenura.settings import DEFAULTS, Settings
from tenura.sources.delivery import select_fields
from tenura.sources.store import Store

TARGET_TABLE = "churn_target"

TARGET_COLUMNS = (
    "customer_no",
    "nb_comptes",
    "date_derniere_cloture",
    "date_premiere_ouverture",
    "nature_client",
    "partyclass",
    "touche_par_campagne",
    "churn",
    "anciennete_jours",
    "flag_date_ouverture_manquante",
)
ACCOUNT_ATTRIBUTES = ("acct_opening_date", "nature_client", "partyclass")
# The export fields that the label is built from.
TARGET_FIELDS = ACCOUNT_FIELDS + ACCOUNT_ATTRIBUTES

# Typical range of retail banking churn rates, in percent.
PLAUSIBLE_RATE_RANGE = (2, 20)
# Churn rates for groups of this size or smaller are too unreliable to report.
SMALL_GROUP_THRESHOLD = 1000


@dataclass(frozen=True)
class ChurnWindow:
    """Labelling rules for one reference date and horizon, as SQL predicates on customer histories."""

    reference_date: date
    horizon_months: int

    @classmethod
    def of(cls, settings: Settings) -> "ChurnWindow":
        """Create a window from the configured reference date and horizon."""
        return cls(settings.reference_date, settings.horizon_months)

    @property
    def start(self) -> str:
        """The window's exclusive start date, as a SQL literal."""
        return literal(self.reference_date)

    @property
    def eligible(self) -> str:
        """The customer had not churned as of the reference date."""
        return f"coalesce(date_derniere_cloture > {self.start}, true)"

    @property
    def churned(self) -> str:
        """The customer's last account closure falls within the window, end date inclusive."""
        end = f"add_months({self.start}, {self.horizon_months})"
        return is_true(
            f"date_derniere_cloture > {self.start} AND date_derniere_cloture <= {end}"
        )

    @property
    def labelled(self) -> str:
        """The customer is eligible, and no closure campaign makes the outcome ambiguous."""
        return f"({self.eligible} AND ({self.churned} OR NOT touche_par_campagne))"

    @property
    def holder(self) -> str:
        """The customer has an account opened by the reference date or with no opening date."""
        return f"(flag_date_ouverture_manquante OR date_premiere_ouverture <= {self.start})"

    @property
    def kept(self) -> str:
        """The customer belongs to the target population."""
        return f"({self.labelled} AND {self.holder})"


def opened_by(reference_date: date) -> str:
    """Return a predicate for accounts opened by the date. Null dates, common on closed accounts, pass."""
    return f"coalesce(acct_opening_date <= {literal(reference_date)}, true)"


def _is_plausible_rate(rate: str) -> str:
    min_rate, max_rate = PLAUSIBLE_RATE_RANGE
    return is_true(f"{rate} >= {min_rate} AND {rate} <= {max_rate}")


def customer_histories(accounts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate accounts per customer: count, first opening, last closure and campaign flag."""
    campaign_days = (
        daily_closures(accounts, settings)
        .filter("is_campaign")
        .selectExpr("close_date AS acct_close_date", "is_campaign")
    )
    # Staged close dates fall between 1900 and the extraction date, which bounds the broadcast size.
    flagged_accounts = accounts.join(
        F.broadcast(campaign_days), "acct_close_date", "left"
    )
    return (
        flagged_accounts.filter("customer_no IS NOT NULL")
        .groupBy("customer_no")
        .agg(
            *to_aliased_columns(
                nb_comptes="count(*)",
                date_derniere_cloture="max(acct_close_date)",
                date_premiere_ouverture="min(acct_opening_date)",
                nature_client=first_non_null("nature_client", "account_no"),
                partyclass=first_non_null("partyclass", "account_no"),
                touche_par_campagne="count(is_campaign) > 0",
                flag_date_ouverture_manquante="count(acct_opening_date) < count(*)",
                undated_accounts="count(*) - count(acct_opening_date)",
                held_accounts=f"count_if({opened_by(settings.reference_date)})",
            )
        )
    )


def label_customers(histories: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the target population with churn labels and `held_accounts` as of the reference date."""
    window = ChurnWindow.of(settings)
    return with_expressions(
        histories.filter(window.kept),
        churn=flag(window.churned),
        anciennete_jours=f"datediff({window.start}, date_premiere_ouverture)",
        reference_date=window.start,
    ).selectExpr(*TARGET_COLUMNS, "held_accounts", "reference_date")


def build_target(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the labelled population from staged rows."""
    accounts = account_rows(staged, ACCOUNT_ATTRIBUTES)
    return label_customers(customer_histories(accounts, settings), settings)


def target_from_export(export: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the labelled population from the raw export in one plan, without intermediate tables."""
    return build_target(
        stage_rows(select_fields(export, TARGET_FIELDS), settings), settings
    )


def construction_report(
    accounts: DataFrame, histories: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row counting the accounts and customers that each labelling rule keeps or drops."""
    window = ChurnWindow.of(settings)
    campaign_closures = zero_if_null("sum(closed_accounts) FILTER (WHERE is_campaign)")
    closure_stats = daily_closures(accounts, settings).agg(
        *to_aliased_columns(
            median_daily_closures="median(closed_accounts)",
            campaign_days="count_if(is_campaign)",
            campaign_accounts=campaign_closures,
            campaign_share_pct=percent(campaign_closures, "sum(closed_accounts)"),
        )
    )
    flagged_histories = with_expressions(
        histories,
        present=window.eligible,
        churned=window.churned,
        clear=window.labelled,
        kept=window.kept,
    )
    rate = percent("count_if(kept AND churned)", "count_if(kept)")
    funnel = flagged_histories.agg(
        *to_aliased_columns(
            already_gone="count_if(NOT present)",
            eligible="count_if(present)",
            ambiguous_dropped="count_if(present AND NOT clear)",
            labelled="count_if(clear)",
            labelled_churners="count_if(clear AND churned)",
            accounts_without_opening=zero_if_null(
                "sum(undated_accounts) FILTER (WHERE clear)"
            ),
            non_holders="count_if(clear AND NOT kept)",
            non_holder_churners="count_if(clear AND NOT kept AND churned)",
            final_customers="count_if(kept)",
            final_churners="count_if(kept AND churned)",
            churn_rate_pct=rate,
            rate_plausible=_is_plausible_rate(rate),
        )
    )
    return cross_join_all(closure_stats, funnel)


def unpivot_report(report: DataFrame) -> DataFrame:
    """Unpivot a single-row report into (indicator, value) rows."""
    row_exprs = (
        {"indicator": literal(name), "value": f"string({name})"}
        for name in report.columns
    )
    return explode_rows(report, [], row_exprs)


def churn_rate_by_customer_type(target: DataFrame) -> DataFrame:
    """Compute the churn rate per customer type, excluding groups too small to be reliable."""
    return (
        target.filter("nature_client IS NOT NULL")
        .groupBy("nature_client")
        .agg(
            *to_aliased_columns(
                customers="count(*)",
                churners="sum(churn)",
                churn_rate_pct=percent("sum(churn)", "count(*)"),
            )
        )
        .filter(f"customers > {SMALL_GROUP_THRESHOLD}")
    )


def backtest(histories: DataFrame, windows: Iterable[ChurnWindow]) -> DataFrame:
    """Compute the population size and churn rate for each window in one pass over the histories."""

    def build_metrics(window: ChurnWindow) -> Expressions:
        is_churner = f"{window.kept} AND {window.churned}"
        rate = percent(f"count_if({is_churner})", f"count_if({window.kept})")
        return {
            "reference_date": window.start,
            "horizon_months": literal(window.horizon_months),
            "customers": f"count_if({window.kept})",
            "churners": f"count_if({is_churner})",
            "campaign_churners": f"count_if({is_churner} AND touche_par_campagne)",
            "churn_rate_pct": rate,
        }

    summary = summary_rows(histories, map(build_metrics, windows))
    return with_expressions(
        summary, rate_plausible=_is_plausible_rate("churn_rate_pct")
    )


def validate_churn_dates(target: DataFrame, settings: Settings = DEFAULTS) -> None:
    """Raise `DataCheckError` unless every churner's last closure is after the reference date."""
    closed_after_reference = is_true(
        f"date_derniere_cloture > {literal(settings.reference_date)}"
    )
    invalid_count = target.filter(f"churn = 1 AND NOT {closed_after_reference}").count()
    if invalid_count:
        raise DataCheckError(
            f"{invalid_count} churners left on or before {settings.reference_date}"
        )


def run_target(store: Store, settings: Settings = DEFAULTS) -> DataFrame:
    """Rebuild and overwrite the target table and its reports from the stored staging table."""
    # Materialize accounts and histories as compressed tables, which are much smaller than checkpoints.
    staged = store.table(STAGING_TABLE).sized().read()
    scratch = Store.scratch(store.spark)
    scratch.table("accounts").replace(account_rows(staged, ACCOUNT_ATTRIBUTES))
    accounts = scratch.table("accounts").sized().read()
    histories = scratch.table("histories").replace(
        customer_histories(accounts, settings)
    )
    target = label_customers(histories, settings)
    validate_churn_dates(target, settings)
    stored, _ = run_concurrently(
        lambda: store.table(TARGET_TABLE).replace(target),
        lambda: store.write_reports(
            target_construction=unpivot_report(
                construction_report(accounts, histories, settings)
            ),
            target_rate_by_nature=churn_rate_by_customer_type(target),
        ),
    )
    return stored
