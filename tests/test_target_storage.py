"""Tests that the target job materializes intermediate DataFrames as compressed files."""

from tenura import Settings
from tenura.functions.expressions import with_expressions
from tenura.plans import target
from tenura.plans.staging import STAGING_TABLE


def test_accounts_and_histories_are_materialized_with_zstd(spark, store, monkeypatch):
    staged_df = with_expressions(
        spark.range(40),
        line_no="id",
        account_no="string(id)",
        customer_no="string(id % 10)",
        acct_opening_date="DATE'2020-01-01'",
        acct_close_date="if(id = 0, DATE'2025-06-01', NULL)",
        nature_client="'PPH'",
        partyclass="'Retail'",
    )
    store.table(STAGING_TABLE).replace(staged_df)
    settings = Settings()
    original_report = target.construction_report
    input_files = []

    def capture_input_files(accounts_df, histories_df, *args):
        if any(arg is settings for arg in args):
            input_files.extend([accounts_df.inputFiles(), histories_df.inputFiles()])
        return original_report(accounts_df, histories_df, *args)

    monkeypatch.setattr(target, "construction_report", capture_input_files)
    assert target.run_target(store, settings).selectExpr(
        "count(*)", "sum(churn)"
    ).first() == (10, 1)
    assert [{path.split(".")[-2] for path in paths} for paths in input_files] == [
        {"zstd"},
        {"zstd"},
    ]
