"""Tests for the churn label, the modelling table and their validation checks, using hand-written rows."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tenura import Settings
from tenura.errors import DataCheckError, MissingInputError
from tenura.functions.expressions import with_expressions
from tenura.plans.modelling import (
    MODELLING_TABLE,
    validate_modelling,
    modelling_from_export,
    run_modelling,
)
from tenura.plans.staging import STAGING_TABLE, stage_rows
from tenura.plans.target import build_target, validate_churn_dates, run_target
from tests.support import export_frame, collect_by_key


def make_account_row(customer_no, number, opened="20200101", closed=None, **fields):
    dates = {"acct_opening_date": opened, "acct_close_date": closed}
    return {"customer_no": customer_no, "account_no": number, **dates, **fields}


def labels(spark, rows, **settings):
    target_df = build_target(
        stage_rows(export_frame(spark, rows)), Settings(**settings)
    )
    return collect_by_key(target_df, "customer_no", "churn")


def store_target(spark, store, rows):
    store.table(STAGING_TABLE).replace(stage_rows(export_frame(spark, rows)))
    return run_target(store)


def test_churn_window_excludes_reference_date_and_includes_end_date(spark):
    close_dates = ["20241231", "20250101", "20250630", "20251231", "20260101"]
    rows = [make_account_row(day, day, closed=day) for day in close_dates]
    assert labels(spark, rows) == dict(zip(close_dates[1:], [1, 1, 1, 0]))
    assert labels(spark, rows, horizon_months=6) == dict(
        zip(close_dates[1:], [1, 1, 0, 0])
    )


def test_only_account_holders_on_reference_date_are_labelled(spark):
    rows = [
        make_account_row("undated", "1", opened=None),
        make_account_row("newcomer", "2", opened="20250101"),
        make_account_row("no account", None),
        make_account_row("second owner", "3"),
        make_account_row(None, "3"),
        make_account_row("first owner", "3", opened="20241231"),
    ]
    assert labels(spark, rows) == {"undated": 0, "first owner": 0}


def test_closure_campaign_excludes_only_customers_with_ambiguous_outcome(spark):
    rows = [make_account_row(f"late{n}", f"a{n}", closed="20260115") for n in range(3)]
    rows += [
        make_account_row(f"within{n}", f"b{n}", closed="20250615") for n in range(3)
    ]
    assert labels(spark, rows, campaign_threshold=2) == {
        f"within{n}": 1 for n in range(3)
    }
    assert len(labels(spark, rows, campaign_threshold=3)) == 6


def test_features_ignore_events_after_reference_date(spark):
    profile = {
        "date_of_birth": "19800101",
        "cust_opening_date": "20100101",
        "salary": "900",
    }
    as_of_rows = [make_account_row("1", "a", **profile)]
    review_dates = {"last_review_date": "20250301", "next__review_date": "20260301"}
    current_rows = [
        make_account_row("1", "a", closed="20250601", **profile, **review_dates),
        make_account_row("1", "b", opened="20250201", **profile, **review_dates),
    ]
    as_of_df, current_df = (
        modelling_from_export(export_frame(spark, rows))
        for rows in (as_of_rows, current_rows)
    )
    assert (as_of_df.first().churn, current_df.first().churn) == (0, 1)
    assert as_of_df.drop("churn").collect() == current_df.drop("churn").collect()


def test_churn_date_on_reference_date_fails_validation(spark):
    target_df = with_expressions(
        spark.range(1), churn="1", date_derniere_cloture="DATE'2024-12-31'"
    )
    with pytest.raises(DataCheckError, match="1 churners"):
        validate_churn_dates(target_df)


def test_table_with_target_leakage_is_not_published(spark, store):
    rows = [
        make_account_row(
            str(n), str(n), closed="20250601" if n % 2 else None, salary=str(n % 2)
        )
        for n in range(1000)
    ]
    store_target(spark, store, rows)
    with pytest.raises(DataCheckError, match="salaire"):
        run_modelling(store)
    assert not store.table(MODELLING_TABLE).exists()
    indicators = collect_by_key(
        store.report("target_construction").read(), "indicator", "value"
    )
    assert (indicators["churn_rate_pct"], indicators["rate_plausible"]) == (
        "50.0",
        "false",
    )


def test_modelling_rejects_target_with_different_reference_date(spark, store):
    store_target(spark, store, [make_account_row("1", "a")])
    with pytest.raises(PySparkException, match="not built for 2023-12-31"):
        run_modelling(store, Settings(reference_date=date(2023, 12, 31)))


def test_validate_modelling_reports_failed_check(spark, store):
    with pytest.raises(MissingInputError):
        validate_modelling(store)
    store_target(
        spark,
        store,
        [make_account_row("1", "a"), make_account_row("2", "b", closed="20250601")],
    )
    valid_df = run_modelling(store)
    assert collect_by_key(validate_modelling(store), "class_label", "share_pct") == {
        "Churn": 50,
        "Non Churn": 50,
    }
    for invalid_df, expected_error in (
        (valid_df.union(valid_df), "repeated customer_no"),
        (with_expressions(valid_df, churn="0"), "in the target"),
        (
            with_expressions(valid_df, Target_Churn="churn"),
            "forbidden columns: Target_Churn",
        ),
    ):
        store.table(MODELLING_TABLE).replace(invalid_df)
        with pytest.raises(DataCheckError, match=expected_error):
            validate_modelling(store)
