"""Test metrics against brute-force results, and request validation with synthetic request bodies."""

import json
import random
from statistics import mean

import pytest

from tenura.plans.features import MODEL_FEATURES
from tenura.scoring import queries
from tenura.scoring.forms import parse_requests
from tenura.scoring.metrics import infer_thresholds, model_metrics, sweep_thresholds
from tenura.scoring.ranking import estimate_auc_metrics
from tenura.sources.literals import create_dataframe
from tests.support import collect_by_key, collect_rows

PREDICTION_SCHEMA = "model_name string, churn_probability double, churn int"
NULL_FEATURES_BODY = json.dumps(dict.fromkeys(map(str.upper, MODEL_FEATURES)))


def generate_predictions():
    rng = random.Random(3)
    transforms = {
        "smooth": lambda score: score,
        "tied": lambda score: round(score, 1),
        "crowded": lambda score: 0.5 + score * 1e-9,
    }
    base_scores = [rng.random() for _ in range(300)]
    return [
        (name, transform(score), int(rng.random() < score**3))
        for name, transform in transforms.items()
        for score in base_scores
    ]


def brute_force_auc_metrics(predictions, model_name):
    model_rows = [(p, churn) for model, p, churn in predictions if model == model_name]
    positive_scores, negative_scores = (
        [p for p, churn in model_rows if churn == label] for label in (1, 0)
    )
    roc_auc = mean(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )
    return roc_auc, mean(
        mean(churn for p, churn in model_rows if p >= threshold)
        for threshold in positive_scores
    )


def test_exact_auc_matches_brute_force(spark):
    predictions = generate_predictions()
    for name, row in collect_by_key(
        model_metrics(create_dataframe(spark, predictions, PREDICTION_SCHEMA)),
        "model_name",
    ).items():
        assert (row["roc_auc"], row["pr_auc"]) == pytest.approx(
            brute_force_auc_metrics(predictions, name)
        )


def test_approximate_auc_is_within_tolerance_even_for_clustered_scores(spark):
    predictions = generate_predictions()
    estimates = collect_by_key(
        estimate_auc_metrics(create_dataframe(spark, predictions, PREDICTION_SCHEMA)),
        "model_name",
    )
    assert len(estimates) == 3
    for name, row in estimates.items():
        roc_auc, pr_auc = brute_force_auc_metrics(predictions, name)
        assert row["approx_roc_auc"] == pytest.approx(roc_auc, abs=0.005)
        assert row["approx_pr_auc"] == pytest.approx(pr_auc, abs=0.01)


def test_approximate_auc_is_within_tolerance_on_sample_feed(spark, sample_folder):
    exact = collect_by_key(queries.model_comparison(spark, sample_folder), "model_name")
    estimates = collect_by_key(
        queries.approx_ranking_metrics(spark, sample_folder), "model_name"
    )
    assert estimates.keys() == exact.keys()
    for name, row in estimates.items():
        assert (row["cases"], row["churners"]) == (
            exact[name]["cases"],
            exact[name]["churners"],
        )
        assert row["approx_roc_auc"] == pytest.approx(exact[name]["roc_auc"], abs=0.005)
        assert row["approx_pr_auc"] == pytest.approx(exact[name]["pr_auc"], abs=0.01)


def test_single_class_input_gives_null_roc_auc_and_zero_f1(spark):
    predictions_df = create_dataframe(
        spark, [("stayers", 0.1, 0), ("churners", 0.1, 1)], PREDICTION_SCHEMA
    )
    exact_df = model_metrics(predictions_df).select(
        "model_name", "roc_auc", "pr_auc", "f1_score"
    )
    assert sorted(exact_df.collect()) == [
        ("churners", None, 1.0, 0.0),
        ("stayers", None, None, 0.0),
    ]
    estimated_df = estimate_auc_metrics(predictions_df).select(
        "model_name", "approx_roc_auc", "approx_pr_auc"
    )
    assert sorted(estimated_df.collect()) == [
        ("churners", None, 1.0),
        ("stayers", None, None),
    ]


def test_sweep_includes_thresholds_with_no_positive_predictions(spark):
    sweep_df = sweep_thresholds(
        create_dataframe(spark, [("m", 0.2, 1)], PREDICTION_SCHEMA), [0.2, 0.9]
    )
    assert collect_by_key(sweep_df, "threshold", "f1_score") == {0.2: 1.0, 0.9: 0.0}


def test_threshold_inference_prefers_the_first_candidate_and_has_a_default(spark):
    scores_df = create_dataframe(
        spark,
        [("m", 0.9, 1), ("m", 0.1, 0)],
        PREDICTION_SCHEMA.replace("churn int", "flagged int"),
    )
    assert collect_by_key(
        infer_thresholds(scores_df, [0.6, 0.3]), "threshold", "chosen"
    ) == {0.6: True, 0.3: False}
    assert collect_by_key(infer_thresholds(scores_df, []), "threshold", "chosen") == {
        0.5: True
    }


def with_entries(text):
    return f"{NULL_FEATURES_BODY[:-1]}, {text}}}"


def parse_request_bodies(spark, bodies):
    rows = [(request_id, None, body) for request_id, body in enumerate(bodies)]
    requests_df = create_dataframe(
        spark, rows, "request_id bigint, sent_at timestamp, body string"
    )
    return collect_rows(parse_requests(requests_df).orderBy("request_id"))


@pytest.mark.parametrize(
    ("status", "bodies"),
    [
        (
            "bad_body",
            [
                None,
                "",
                " ",
                "{}",
                "null",
                "7",
                '"x"',
                f"[{NULL_FEATURES_BODY}]",
                NULL_FEATURES_BODY[:-1],
            ],
        ),
        (
            "bad_body",
            [
                NULL_FEATURES_BODY + suffix
                for suffix in ("}", "]", " x", ",{}", ',"a":1', NULL_FEATURES_BODY)
            ],
        ),
        (
            "bad_body",
            map(
                with_entries,
                ["", "'a': 1", '"a": NaN', '"a": 01', '"a": "\n"', '"a": [1,]'],
            ),
        ),
        (
            "missing_features",
            [
                NULL_FEATURES_BODY.lower(),
                f'{{"form": {NULL_FEATURES_BODY}}}',
                NULL_FEATURES_BODY.replace('"AGE"', '"AGE "'),
            ],
        ),
        (
            "bad_value",
            [
                with_entries(f'"AGE": {value}')
                for value in ('"4"', '"NaN"', "true", "[]", "{}")
            ],
        ),
        (
            "bad_value",
            [
                with_entries('"AGE": {"a": 1, "a": 2}'),
                with_entries('"AGE": 1, "AGE": ""'),
            ],
        ),
        (
            "valid",
            [
                f"\n {NULL_FEATURES_BODY}\t",
                with_entries('"AGE": "x", "AGE": 4'),
                with_entries('"AGE": 1e999'),
            ],
        ),
        (
            "valid",
            map(
                with_entries,
                ['"SEGMENT": {"a": 1, "a": 2}', '"age": "x"', '"\\u0041GE": 3'],
            ),
        ),
        (
            "valid",
            map(
                with_entries,
                [f'"AGE": {"9" * 60}', '"AGE": {"a": 1, "a": 2}, "AGE": 2'],
            ),
        ),
    ],
)
def test_request_validation_assigns_expected_status(spark, status, bodies):
    statuses = [
        request["request_status"] for request in parse_request_bodies(spark, bodies)
    ]
    assert statuses == [status] * len(statuses)


def test_request_parsing_extracts_features_and_lists_missing_ones(spark):
    complete_body = with_entries(
        '"AGE": 41.7, "SALAIRE": 8e2, "SEGMENT": "Elite", "HAS_SALAIRE": true'
    )
    partial_body = NULL_FEATURES_BODY.replace('"SEGMENT"', '"x"').replace(
        '"AGE"', '"y"'
    )
    complete_row, partial_row = parse_request_bodies(
        spark, [complete_body, partial_body]
    )
    features = [
        complete_row[name]
        for name in ("age", "salaire", "segment", "has_salaire", "score_kyc")
    ]
    assert features == [41.7, 800.0, "Elite", "true", None]
    assert (complete_row["missing_count"], complete_row["missing_names"]) == (0, "")
    assert (partial_row["missing_count"], partial_row["missing_names"]) == (
        2,
        "AGE,SEGMENT",
    )
