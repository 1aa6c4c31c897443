"""Test report business rules on small datasets against hand-calculated results."""

import json
import math
from datetime import UTC, datetime

import pytest
from tenura.analytics import dashboards, segments, status
from tenura.analytics.profiles import look_up_profiles
from tenura.functions.expressions import with_expressions
from tenura.plans.features import MODEL_CATEGORIES, MODEL_FEATURES, MODEL_NUMBERS
from tenura.profiling.distributions import profile_raw_dates
from tenura.profiling.grain import audit_grain
from tenura.scoring import monitoring
from tenura.scoring.drift import feature_drift
from tenura.scoring.metrics import class_report
from tenura.sources.literals import create_dataframe
from tenura.warehouse.dimensions import build_dim_risk
from tests.support import assert_rows, export_frame

FEATURE_TYPES = dict.fromkeys(MODEL_NUMBERS, "double") | dict.fromkeys(
    MODEL_CATEGORIES, "string"
)


@pytest.fixture
def table(spark):
    """Return a DataFrame factory that adds any `null_columns` missing from the schema as typed nulls."""

    def build_df(schema, *rows, null_columns=None):
        df = create_dataframe(spark, rows, schema)
        missing = {
            name: data_type
            for name, data_type in (null_columns or {}).items()
            if name not in df.columns
        }
        return with_expressions(
            df,
            **{
                name: f"cast(NULL AS {data_type})"
                for name, data_type in missing.items()
            },
        )

    return build_df


@pytest.fixture
def customers(table):
    return table(
        "churn int, segment string, anciennete_client_annees double, salaire double",
        (1, "A", 2.0, 100.0),
        (0, "A", 2.1, 200.0),
        (1, "B", 0.0, 200.0),
        (0, "B", None, 400.0),
        (0, None, -0.1, None),
        null_columns=FEATURE_TYPES,
    )


@pytest.fixture
def cases(table):
    rows = [(1.0, 1), (0.5, 1), (0.5, 0), (0.1, 0), (0.0, 0)]
    return with_expressions(
        table("churn_probability double, churn int", *rows), model_name="'m'"
    )


def test_segments_are_ordered_by_band_or_by_rate_and_then_name(customers):
    assert_rows(
        segments.build_segment_report(customers).filter(
            "dimension IN ('segment', 'tenure_group')"
        ),
        ("segment", "A", 2, 1, 50, 1),
        ("segment", "B", 2, 1, 50, 2),
        ("segment", "UNKNOWN", 1, 0, 0, 3),
        ("tenure_group", "0-2 Years", 2, 2, 100, 1),
        ("tenure_group", "2-5 Years", 1, 0, 0, 2),
    )


def test_boundary_salaries_fall_in_lower_quartile(customers):
    assert_rows(
        segments.build_salary_quartile_report(customers),
        ("Low", 1, 100, 100, 1, 1, 100),
        ("Medium-Low", 2, 200, 200, 2, 1, 50),
        ("High", 4, 400, 400, 1, 0, 0),
    )


def test_group_churn_is_compared_with_parent_and_complement(customers):
    assert_rows(
        segments.decompose_churn(customers, ["segment"]),
        (0, "All", 5, 2, 40, None, 1),
        (1, "A", 2, 1, 50, 50, 1.25),
        (1, "B", 2, 1, 50, 50, 1.25),
        (1, "Unknown", 1, 0, 0, 0, 0),
    )
    replicated_df = customers.selectExpr("*", "explode(sequence(1, 1000))")
    assert_rows(
        segments.rank_key_influencers(replicated_df, ["segment"]).drop("feature"),
        ("A", 2000, 1000, 50, 100 / 3, 1.25, 1),
        ("B", 2000, 1000, 50, 100 / 3, 1.25, 2),
        ("Unknown", 1000, 0, 0, 50, 0, None),
    )


def test_status_churn_by_product_ownership_tenure_and_merged_quintile(table):
    labelled_df = table(
        "target_churn int, has_loan int, customer_tenure_years double, balance double",
        *[(1, 1, 2.0, 0.0), (0, 1, 100.0, 0.0), (1, 0, 100.1, 0.0), (0, 0, None, 0.0)],
        *[(0, 0, None, 10.0), (1, 0, None, 20.0)],
        null_columns=dict.fromkeys(status.STATUS_INPUT_COLUMNS, "int")
        | dict.fromkeys(status.CATEGORICAL_DIMENSIONS, "string"),
    )
    assert_rows(
        status.build_status_report(labelled_df),
        ("product_owned", "has_loan", 2, 1, 50),
        ("tenure_group", "<2 Years", 1, 1, 100),
        ("tenure_group", ">20 Years", 1, 0, 0),
    )
    quintiles_df = status.build_quintile_report(labelled_df, ["balance"]).drop(
        "measure"
    )
    assert_rows(quintiles_df, (1, 0, 10, 5, 2, 40), (2, 10, 20, 1, 1, 100))


def test_profile_lookup_adds_display_text_and_flags_unknown_customers(table):
    customers_df = table(
        "customer_no string, jours_avant_prochaine_revue int, situation_familiale string",
        *[("1", 0, "M"), ("2", -3, "V"), ("3", None, None)],
        null_columns=FEATURE_TYPES | {"dossier_complet": "boolean"},
    )
    result_df = look_up_profiles(
        customers_df,
        table("id string", *zip([" 1.0", "1", "2", "3", "4", "NULL"])),
        "id",
    )
    assert_rows(
        result_df.select("customer_no", "found", "review_text", "marital_text"),
        ("1", True, "Review due today", "Married"),
        ("2", True, "Overdue by 3 days", "V"),
        ("3", True, "Not available", "Not available"),
        ("4", False, None, None),
    )


def test_dashboard_reports_return_expected_rows(table):
    snapshot_df = table(
        "customer_id string, branch_code string, zone string, actual_churn int, is_active boolean,"
        " high_value_customer boolean, account_count long, total_balance double",
        ("a", "1", "N", 1, True, False, 1, 10.0),
        ("b", "1", "N", 0, True, False, 2, None),
        ("c", "1", "N", 0, True, True, 3, 90.0),
        ("d", None, None, 1, False, False, 1, None),
        null_columns={"customer_segment": "string"},
    )
    scores_df = table(
        "customer_id string, risk_level string, churn_probability double, predicted_churn int",
        *[("b", "HIGH", 0.8, 1), ("a", "HIGH", 0.8, None), ("c", "HIGH", 0.5, 1)],
    )
    assert_rows(
        dashboards.portfolio_by_branch(snapshot_df),
        ("N", "1", "Unknown", 3, 3, 1, 6, 100, 2, 75),
        ("Unknown", "Unknown", "Unknown", 1, 0, 0, 1, 0, 1, 25),
    )
    assert_rows(
        dashboards.churn_concentration(snapshot_df),
        ("1", "N", 3, 1, 100 / 3, 2 / 3, 1, 50, 50),
        ("Unknown", "Unknown", 1, 1, 100, 2, 2, 50, 100),
    )
    assert_rows(
        dashboards.risk_exposure(snapshot_df, scores_df),
        ("N", "HIGH", 3, 2, 1, 100, 90, 0.7, 100),
        ("Unknown", "UNSCORED", 1, 0, 0, 0, 0, None, 100),
    )
    call_list_df = dashboards.build_retention_call_list(
        snapshot_df, scores_df, per_branch=2
    )
    assert_rows(call_list_df.select("call_rank", "customer_id"), (1, "c"), (2, "a"))


def test_probability_equal_to_threshold_predicts_churn(cases):
    assert_rows(
        class_report(cases).drop("model_name"),
        ("non_churn", 3, 2, 1, 1, 2 / 3, 0.8),
        ("churn", 2, 0, 2, 2 / 3, 1, 0.8),
        ("macro_avg", 5, 2, 3, 5 / 6, 5 / 6, 0.8),
        ("weighted_avg", 5, 2, 3, 13 / 15, 0.8, 0.8),
    )


def test_calibration_bands_include_lower_bound(cases):
    assert_rows(
        monitoring.compute_calibration(cases).drop("model_name"),
        *[
            (1, 1, 0, 0, 0, 0),
            (2, 1, 0, 0.1, 0, 0.01),
            (6, 2, 1, 0.5, 0.5, 0.25),
            (10, 1, 1, 1, 1, 0),
        ],
    )


def test_cumulative_gains_prorate_churners_tied_at_cutoff(cases):
    assert_rows(
        monitoring.cumulative_gains(cases)
        .filter("called_pct IN (10, 20, 40, 60, 100)")
        .drop("model_name"),
        *[
            (10, 0.5, 25, 2.5),
            (20, 1, 50, 2.5),
            (40, 1.5, 75, 1.875),
            (60, 2, 100, 5 / 3),
            (100, 2, 100, 1),
        ],
    )
    assert monitoring.cumulative_gains(cases.filter("churn = 0")).first()[2:] == (
        0,
        None,
        None,
    )


def test_risk_migration_compares_first_and_latest_scores_on_different_days(table):
    day_1, day_2 = (datetime(2026, 2, day, tzinfo=UTC) for day in (1, 2))
    scores_df = table(
        "score_id long, customer_no string, scored_at timestamp, churn_probability double",
        *[(1, "a", day_1, 0.3), (3, "a", day_2, 0.5), (2, "a", day_2, 0.1)],
        *[(4, "b", day_1, 0.4), (5, "b", day_2, 0.4)],
        *[(6, "c", day_1, 0.1), (7, "c", day_1, 0.9), (8, "c", day_2, None)],
    )
    result_df = monitoring.compute_risk_migration(
        with_expressions(scores_df, model_name="'m'")
    ).drop("model_name")
    assert_rows(
        result_df, ("MEDIUM", "HIGH", 1, 0.2, 50), ("MEDIUM", "MEDIUM", 1, 0, 50)
    )


def test_drift_separates_nulls_unseen_values_and_wrong_types(table):
    baseline_df = table(
        "age double, has_salaire boolean",
        (20.0, True),
        (40.0, True),
        null_columns=FEATURE_TYPES,
    )
    null_features = dict.fromkeys(map(str.upper, MODEL_FEATURES))
    # Synthetic payloads: an age on a bin edge, one just above it with a quoted boolean, and an invalid payload.
    payloads = [
        null_features | {"AGE": 20, "HAS_SALAIRE": True},
        null_features | {"AGE": 20.5, "HAS_SALAIRE": "true"},
        {},
    ]
    rows = list(enumerate(map(json.dumps, payloads)))
    requests_df = table(
        "request_id long, body string",
        *rows,
        rows[0],
        null_columns={"sent_at": "timestamp"},
    )
    expected_psi = -0.5 * math.log(0.5) + 0.4999 * math.log(5000)
    assert_rows(
        feature_drift(baseline_df, requests_df).filter(
            "feature IN ('age', 'has_salaire', 'salaire')"
        ),
        ("age", 2, 2, 0, 0, 0, 0),
        ("has_salaire", 2, 2, 0, 0, 1, expected_psi),
        ("salaire", 2, 2, 2, 2, 0, 0),
    )
    empty_input_drift_df = feature_drift(baseline_df.limit(0), requests_df.limit(0))
    assert_rows(
        empty_input_drift_df, *((name, 0, 0, 0, 0, 0, None) for name in MODEL_FEATURES)
    )


def test_risk_level_without_scores_keeps_its_declared_range(table):
    scores_df = table(
        "risk_level string, churn_probability double",
        ("HIGH", 0.5),
        ("HIGH", 0.7),
        ("LOW", 0.0),
    )
    assert_rows(
        build_dim_risk(scores_df).drop("recommended_action"),
        ("HIGH", 1, 0.5, 1, 0.5, 0.7, 0.6),
        ("MEDIUM", 2, 0.3, 0.5, None, None, None),
        ("LOW", 3, 0, 0.3, 0, 0, 0),
    )


def test_grain_audit_detects_shared_accounts_and_mixed_statuses(spark):
    rows = [
        ("1", "a", "Active"),
        ("1", "a", "Active"),
        ("1", "b", "Closed"),
        ("2", " a", "Closed"),
    ]
    rows += [("3", None, None), ("3", "NULL", ""), (None, "c", None)]
    fields = ("customer_no", "account_no", "account_status")
    export_df = export_frame(spark, (dict(zip(fields, row)) for row in rows))
    assert_rows(audit_grain(export_df), (7, 2, 3, 3, 5 / 3, 1, 1, 1, 1))


def test_raw_dates_are_profiled_as_numbers(spark):
    raw_dates = (
        "-19000000",
        "18991231",
        "19000000",
        "20261399",
        "20270000",
        "soon",
        " NULL",
    )
    result_df = profile_raw_dates(
        export_frame(spark, ({"startdate": value} for value in raw_dates)),
        ["startdate"],
    )
    assert_rows(result_df, ("startdate", 1, 1, -19000000, 20270000, 1, 2, 1))
