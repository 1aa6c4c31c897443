"""Tests for the staging and clean export jobs, using hand-written rows."""

from datetime import date

import pytest

from tenura import Delivery, Settings
from tenura.plans.clean import run_clean_export
from tenura.plans.staging import rule_violation_report, run_staging, stage_rows
from tests.support import export_frame, collect_by_key, collect_rows, write_delivery


def test_staging_deduplicates_before_trimming_and_writes_reports(
    spark, store, tmp_path
):
    export_rows = [
        {"customer_no": "1", "salary": "NULL", "branch": "13"},
        {"customer_no": "1", "salary": " ", "branch": "13"},
        {"customer_no": "1 ", "branch": "13"},
        {
            "salary": "950d",
            "branch": "13.0",
            "closure_reason": "DORM",
            "date_of_birth": "18500101",
        },
    ]
    folder = write_delivery(
        tmp_path,
        export_rows,
        ref_branch=[(" 13", "North"), ("13", "South")],
        ref_closure_reason=[("CPT*FIN*DORM ", "Dormant")],
    )
    staged_rows = collect_by_key(run_staging(Delivery(spark, folder), store), "line_no")

    assert {line_no: row["lib_zone"] for line_no, row in staged_rows.items()} == {
        1: "North",
        3: "North",
        4: None,
    }
    assert staged_rows[4]["lib_closure"] == "Dormant"
    assert store.report("staging_repeats").read().collect() == [(4, 3, 1)]
    failures = collect_by_key(
        store.report("staging_conversions").read(), "column_name", "failed_values"
    )
    assert (failures["salary"], failures["date_of_birth"]) == (1, 0)
    violations = collect_by_key(
        store.report("staging_journal").read(), "regle", "lignes_concernees"
    )
    assert violations["date_of_birth_before_1900"] == 1
    coverage = collect_by_key(
        store.report("label_coverage").read(), "code_column", "coverage_pct"
    )
    assert coverage["branch"] == pytest.approx(200 / 3)


def test_rules_are_applied_sequentially(spark):
    export_df = export_frame(
        spark,
        [
            {"date_of_birth": "18991231"},
            {"date_of_birth": "20200101"},
            {"acct_opening_date": "20300101", "acct_close_date": "20250101"},
            {"acct_opening_date": "20200101", "acct_close_date": "18000101"},
        ],
    )
    assert collect_by_key(
        rule_violation_report(export_df), "regle", "lignes_concernees"
    ) == {
        "date_of_birth_before_1900": 1,
        "acct_close_date_before_1900": 1,
        "age_out_of_range": 1,
        "flag_cloture_avant_ouverture": 1,
        "flag_compte_avant_client": 0,
        "flag_echeance_incoherente": 0,
        "acct_opening_date_after_extraction": 1,
    }


def test_extraction_date_is_configurable(spark):
    export_df = export_frame(
        spark, [{"acct_close_date": "20250101"}, {"acct_close_date": "20250102"}]
    )
    staged_df = stage_rows(export_df, Settings(extraction_date=date(2025, 1, 1)))
    assert collect_by_key(staged_df, "line_no", "acct_close_date") == {
        1: date(2025, 1, 1),
        2: None,
    }


def test_clean_export_deduplicates_after_imputation(spark, store, tmp_path):
    export_rows = [
        {"customer_no": "1", "salary": "200", "date_of_birth": "19800101"},
        {"customer_no": " 1.0", "score_kyc": "UNKNOWN", "date_of_birth": "19800101.0"},
        {"customer_no": "2", "salary": "100", "date_of_birth": "21010101"},
        {"salary": "900"},
    ]
    clean_df = run_clean_export(
        Delivery(spark, write_delivery(tmp_path, export_rows)), store
    )

    assert collect_by_key(clean_df, "line_no", "salary") == {
        1: 200.0,
        3: 100.0,
        4: 900.0,
    }
    assert store.report("clean_repeats").read().first().removed_repeats == 1
    salary_stats = collect_by_key(store.report("clean_filling").read(), "column_name")[
        "salary"
    ]
    assert (salary_stats["missing_before"], salary_stats["missing_after"]) == (1, 0)
    failures = collect_by_key(
        store.report("clean_conversions").read(), "column_name", "failed_values"
    )
    assert failures["date_of_birth"] == 1


def test_empty_export_produces_empty_tables_and_zero_violations(spark, store, tmp_path):
    delivery = Delivery(spark, write_delivery(tmp_path, []))
    assert (
        run_staging(delivery, store).count()
        == run_clean_export(delivery, store).count()
        == 0
    )
    violations = collect_rows(store.report("staging_journal").read())
    assert [row["lignes_concernees"] for row in violations] == [0, 0, 0, 0]
