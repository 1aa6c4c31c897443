"""Tests for feature engineering rules on small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from tenura.plans import queries
from tests.support import assert_rows, write_delivery


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on an export built from field names and row tuples."""

    def run_query(query, fields, *rows):
        export_rows = [
            dict(zip(["customer_no", *fields.split()], row, strict=True))
            for row in rows
        ]
        return query(
            spark,
            write_delivery(
                tmp_path, export_rows, ref_branch=[("1", "North"), ("2", "East")]
            ),
        )

    return run_query


def test_demographics_use_first_non_null_values_and_right_closed_bins(result):
    actual_df = result(
        queries.snapshot_demographics,
        "date_of_birth cust_opening_date nationality partyclass",
        ("1", None, "20160219", "TN", "Retail"),
        ("1", "20010219", "20200101", "FR", "Elite"),
        ("2", "20000219", None, "tn", "Elite"),
        ("3", "00000000", "20250819", None, "Elite"),
        (None, "19800101", None, "TN", "Retail"),
    )
    assert_rows(
        actual_df.drop("is_resident", "marital_status_group"),
        ("1", 25, "18-25", 10.0, 1, "Retail"),
        ("2", 26, "26-35", None, 0, "Elite"),
        ("3", None, None, 0.5, 0, "Elite"),
    )


def test_portfolio_deduplicates_accounts_and_prefers_active_status(result):
    actual_df = result(
        queries.snapshot_portfolio,
        "account_no account_status account_category acct_balance",
        ("1", "a", "Closed", "10", None),
        ("1", "a", "Active", "11", "100"),
        ("1", "a", "Active", "10", "999"),
        ("1", "b", "Closed", "10", "-40"),
        ("1", "c", None, None, None),
        ("2", None, "Active", "10", "7"),
    )
    assert_rows(
        actual_df, ("1", 3, 1, 1, 60, 30, 100, -40, 1, 1, 1, 1, 1 / 3), ("2", *[0] * 12)
    )


def test_financial_bins_include_upper_bound(result):
    actual_df = result(
        queries.snapshot_financials,
        "account_no salary acct_balance",
        ("1", "a", "1000", "1000"),
        ("2", "b", "5000", "100000"),
        ("3", "c", "0", "100000.5"),
        ("4", "d", None, "-1"),
        ("5", "e", "5001", None),
    )
    assert_rows(
        actual_df.select(
            "salary",
            "high_value_customer",
            "salary_level",
            "balance_level",
            actual_df.columns[-1],
        ),
        (1000, 0, "LOW", "LOW_POSITIVE", 1),
        (5000, 0, "HIGH", "HIGH", 20),
        (0, 1, "NO_POSITIVE_SALARY", "VERY_HIGH", 0),
        (3000, 0, "MEDIUM", "NEGATIVE", -1 / 3000),
        (5001, 1, "HIGH", "ZERO", 0),
    )


def test_product_keyword_matching_is_case_insensitive(result):
    actual_df = result(
        queries.snapshot_products,
        "product product_line account_type_desc",
        ("1", "crd.auto", "X", None),
        ("1", "CRD.AUTO", "Y", "Compte courant"),
        ("2", None, None, "epargne CURxACCT"),
    )
    assert_rows(actual_df, ("1", 1, 0, 2, 3, 1, 0, 0, 1), ("2", 0, 0, 0, 0, 0, 1, 0, 0))


def test_review_is_overdue_from_day_after_due_date(result):
    actual_df = result(
        queries.snapshot_compliance,
        "score_kyc completed_file next__review_date",
        ("1", "h2", "yes", "20260218"),
        ("2", "H1", "NO", "20260219"),
        ("3", "LR", None, "20260321"),
        ("4", "MR", None, "20260322"),
        ("5", None, None, None),
    )
    flags = (
        "file_completed_flag",
        "high_kyc_risk",
        "very_high_kyc_risk",
        "review_overdue",
    )
    assert_rows(
        actual_df.select(
            "kyc_risk_level", *flags, "days_to_next_review", "review_status"
        ),
        ("H2", 1, 1, 1, 1, -1, "OVERDUE"),
        ("H1", 0, 1, 0, 0, 0, "DUE_WITHIN_30_DAYS"),
        ("LR", 0, 0, 0, 0, 30, "DUE_WITHIN_30_DAYS"),
        ("MR", 0, 0, 0, 0, 31, "DUE_WITHIN_90_DAYS"),
        ("UNKNOWN", 0, 0, 0, 0, None, "UNKNOWN"),
    )


def test_main_branch_ignores_duplicates_and_breaks_ties_lexicographically(result):
    actual_df = result(
        queries.snapshot_relationship,
        "account_no branch currency",
        ("1", "a", "9", "TND"),
        ("1", "a", "9", "TND"),
        ("1", "b", "10", "TND"),
        ("1", "c", None, "EUR"),
        ("2", "d", None, None),
    )
    columns = (
        "nb_branches",
        "main_branch",
        "is_multi_branch",
        "nb_currencies",
        "main_currency",
    )
    assert_rows(
        actual_df.select(*columns),
        (2, "10", 1, 2, "TND"),
        (0, "UNKNOWN", 0, 0, "UNKNOWN"),
    )


HOLDINGS = (
    "account_no acct_opening_date acct_close_date acct_balance branch product product_line startdate",
    ("1", "a", "20241231", None, "-10", "2", "P1", "LENDING", "20241231"),
    ("1", "b", "20241221", None, "30", "1", "P2", "DEPOSITS", "20250101"),
    ("1", "c", "20250101", None, "999", "2", "P3", "ACCOUNTS", None),
    ("2", "d", None, "20251231", None, None, None, None, None),
    ("3", "e", "20200101", "20241231", "5", "1", "P1", "LENDING", None),
)


def test_holdings_are_computed_as_of_reference_date(result):
    assert_rows(
        result(queries.account_portfolio_at_reference, *HOLDINGS),
        ("1", 2, 2, 0, 0, 2, False, 20, 10, -10, 30, True, True, 10, "1", "East"),
        (
            "2",
            1,
            1,
            0,
            0,
            0,
            False,
            None,
            None,
            None,
            None,
            False,
            False,
            None,
            None,
            None,
        ),
    )
    assert_rows(
        result(queries.product_holding_at_reference, *HOLDINGS),
        ("1", 1, 1, True, False, False, False),
        ("2", 0, 0, False, False, False, False),
    )
    assert_rows(
        result(queries.holding_leakage_screen, *HOLDINGS).filter(
            "feature IN ('solde_total', 'nb_devises')"
        ),
        ("solde_total", 1, 100, 0, 100),
        ("nb_devises", 2, 100, 100, 0),
    )


def test_daily_closures_are_outliers_only_above_ten_times_median(result):
    daily_closures = {
        "20250101": 1,
        "20250102": 1,
        "20250103": 1,
        "20250104": 10,
        "20250105": 12,
        None: 3,
    }
    rows = [
        ("1", f"{day}-{i}", day)
        for day, count in daily_closures.items()
        for i in range(count)
    ]
    assert_rows(
        result(queries.mass_closure_days, "account_no acct_close_date", *rows, rows[0]),
        *((date(2025, 1, day), 1, 4, 1, False, False) for day in (1, 2, 3)),
        (date(2025, 1, 4), 10, 40, 1, False, False),
        (date(2025, 1, 5), 12, 48, 1, False, True),
    )


def test_missing_balances_are_compared_between_open_and_closed_accounts(result):
    actual_df = result(
        queries.missingness_by_outcome,
        "account_no acct_close_date acct_balance",
        ("2", "a", None, None),
        ("1", "a", None, "5"),
        ("1", "b", None, "1,5"),
        ("1", "c", "20241231", None),
        ("1", "d", "20250101", "0"),
    )
    assert_rows(
        actual_df.filter("attribute = 'acct_balance'").drop("attribute"),
        ("open", 2, 1, 50, 50),
        ("closed_2024", 1, 1, 100, 50),
        ("closed_2025", 1, 0, 0, 50),
    )
