"""The export at account grain, and reports on account closures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenura.functions.expressions import with_expressions, literal, to_aliased_columns
from tenura.functions.numbers import percent
from tenura.operators.grouping import first_row_per_key
from tenura.operators.summaries import explode_rows
from tenura.settings import DEFAULTS, Settings
from tenura.sources.schemas import LINE_NO

# Export fields required to build an account row.
ACCOUNT_FIELDS = ("account_no", "customer_no", "acct_close_date")

# Flag days above this multiple of the median daily closures. The ratio is independent of bank size.
CLOSURE_SPIKE_FACTOR = 10
# Account attributes that the core system tends to erase once an account is closed.
ERASED_ON_CLOSING = (
    "acct_balance",
    "currency",
    "account_category",
    "acct_opening_date",
    "product_line",
)


def account_rows(staged_df: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Return one row per account with its owner, closure date and the given attributes.

    The export has one row per product. Each account takes its first row with the smallest
    customer number, or its first row overall if all customer numbers are null.
    """
    return first_row_per_key(
        staged_df.filter("account_no IS NOT NULL"),
        keys=["account_no"],
        order=["customer_no IS NULL", "customer_no", LINE_NO],
        kept=["customer_no", "acct_close_date", *attributes],
    )


def daily_closures(accounts_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count closed accounts per day and flag days above the threshold as bank-run closure campaigns."""
    daily_df = (
        accounts_df.groupBy(*to_aliased_columns(close_date="acct_close_date"))
        .agg(*to_aliased_columns(closed_accounts="count(*)"))
        .filter("close_date IS NOT NULL")
    )
    return with_expressions(
        daily_df, is_campaign=f"closed_accounts > {settings.campaign_threshold}"
    )


def closure_calendar(staged_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each day with closures, compared with the overall total and the daily median.

    The unpartitioned windows process only one row per day, regardless of the export's size.
    """
    daily_df = with_expressions(
        daily_closures(account_rows(staged_df), settings),
        share_pct=percent("closed_accounts", "sum(closed_accounts) OVER ()"),
        median_daily_closures="percentile(closed_accounts, 0.5) OVER ()",
    )
    return daily_df.selectExpr(
        "close_date",
        "closed_accounts",
        "share_pct",
        "median_daily_closures",
        "is_campaign",
        f"closed_accounts > {CLOSURE_SPIKE_FACTOR} * median_daily_closures AS is_unusual",
    )


def missingness_by_closing_year(
    staged_df: DataFrame, attributes: Sequence[str] = ERASED_ON_CLOSING
) -> DataFrame:
    """Compute attribute null rates for open accounts and for accounts closed in each year.

    An attribute that is null mostly on closed accounts leaks the outcome, regardless of its value.
    """
    outcome = "coalesce(concat('closed_', string(year(acct_close_date))), 'open')"
    null_counts = {
        f"missing_{name}": f"count_if({name} IS NULL)" for name in attributes
    }
    outcomes_df = (
        account_rows(staged_df, attributes)
        .groupBy(*to_aliased_columns(outcome=outcome))
        .agg(*to_aliased_columns(accounts="count(*)", **null_counts))
    )
    row_exprs = (
        {
            "attribute": literal(name),
            "accounts": "accounts",
            "missing_accounts": f"missing_{name}",
            "missing_pct": percent(f"missing_{name}", "accounts"),
        }
        for name in attributes
    )
    open_missing_pct = (
        "max(if(outcome = 'open', missing_pct, NULL)) OVER (PARTITION BY attribute)"
    )
    return with_expressions(
        explode_rows(outcomes_df, ["outcome"], row_exprs),
        open_missing_pct=open_missing_pct,
    )
