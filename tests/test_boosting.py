"""Tests for boosted trees: Spark job count, numerical correctness and reproducibility across clusters."""

from dataclasses import replace
from unittest.mock import PropertyMock, patch

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector, vector_to_array

from tenura import Settings
from tenura.functions.expressions import with_expressions
from tenura.models.boosting import fit_boosted_trees
from tenura.models.classifiers import BOOSTED, CLASSIFIER_SPECS, ChurnModel
from tenura.models.preparation import Preparation
from tenura.models.split import ClassSizes
from tenura.plans.features import MODEL_CATEGORIES, MODEL_NUMBERS
from tenura.sources.literals import create_dataframe

ROWS = 600
CHURNER_WEIGHT = 2.5
FEW_ROUNDS = Settings(boosting_rounds=3)
# One numeric feature and one categorical feature with three one-hot encoded levels.
SOURCES = [(0, None), (1, 0), (1, 1), (1, 2)]


@pytest.fixture
def customers(spark):
    rng = np.random.default_rng(3)
    codes = np.c_[rng.integers(0, 90, ROWS), rng.integers(0, 3, ROWS)].astype(float)
    churn = codes[:, 0] + 40 * (codes[:, 1] == 1) + rng.normal(0, 25, ROWS) > 80
    rows = zip(
        (f"{i:04d}" for i in range(ROWS)), churn.astype(int).tolist(), codes.tolist()
    )
    df = create_dataframe(
        spark, rows, "customer_no string, churn int, codes array<double>"
    )
    one_hot_sql = ", ".join(f"double(codes[1] = {code})" for code in range(3))
    encoded_df = with_expressions(df, inputs=f"array(codes[0], {one_hot_sql})")
    return encoded_df.withColumn("features", array_to_vector("inputs"))


def collect_scores(model, customers_df):
    predictions_df = (
        model.setLeafCol("leaves").transform(customers_df).orderBy("customer_no")
    )
    scores_df = predictions_df.select(
        "churn", vector_to_array("probability")[1], vector_to_array("leaves")
    )
    return [np.array(column) for column in zip(*scores_df.collect())]


def test_each_boosting_round_runs_one_spark_job(spark):
    train_df = with_expressions(
        spark.range(500),
        **{name: f"double(id % {7 + i})" for i, name in enumerate(MODEL_NUMBERS)},
        **dict.fromkeys(MODEL_CATEGORIES, "'same'"),
        customer_no="string(id)",
        churn="int(pmod(hash(id), 4) = 0)",
    )
    preparation = Preparation(
        dict.fromkeys(MODEL_NUMBERS, 0.0),
        dict.fromkeys(MODEL_CATEGORIES, "same"),
        {name: ["same"] for name in MODEL_CATEGORIES},
    )
    class_sizes = ClassSizes.of(train_df)
    sc = spark.sparkContext

    def count_jobs(rounds):
        sc.setLocalProperty("spark.jobGroup.id", f"boosting-{rounds}")
        try:
            ChurnModel.fit(
                CLASSIFIER_SPECS[BOOSTED],
                train_df,
                preparation,
                class_sizes,
                Settings(boosting_rounds=rounds),
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"boosting-{rounds}"))

    assert count_jobs(12) - count_jobs(2) < 20


def test_leaves_are_fitted_to_residuals_of_previous_trees(customers):
    settings = Settings(boosting_rounds=23)
    model = fit_boosted_trees(customers, SOURCES, CHURNER_WEIGHT, 1, settings)
    churn, probabilities, leaves = collect_scores(model, customers)
    signs = 2 * churn - 1
    weights = np.where(churn, CHURNER_WEIGHT, 1)
    margins = np.zeros(ROWS)
    for tree_index, leaf_ids in enumerate(leaves.astype(int).T):
        sample_mask = (
            np.random.default_rng([settings.model_seed, tree_index, 1]).random(
                ROWS, np.float32
            )
            < 0.8
        )
        residuals = (
            0.05 * 4 * signs / (1 + np.exp(2 * signs * margins))
            if tree_index
            else signs
        )
        leaf_weights = np.bincount(leaf_ids, sample_mask * weights)
        assert (
            len(leaf_weights) > 2
            and leaf_weights.min() >= settings.least_leaf_share * weights.sum()
        )
        margins += (
            np.bincount(leaf_ids, sample_mask * weights * residuals) / leaf_weights
        )[leaf_ids]
    assert leaves.shape == (ROWS, 23) and max(tree.depth for tree in model.trees) == 5
    assert np.allclose(probabilities, 1 / (1 + np.exp(-2 * margins)), rtol=0, atol=1e-6)


def test_seeded_training_is_deterministic_regardless_of_parallelism(customers):
    def fit_and_score(df, settings):
        return collect_scores(
            fit_boosted_trees(df, SOURCES, CHURNER_WEIGHT, 3, settings), customers
        )[1].tolist()

    expected = fit_and_score(customers, FEW_ROUNDS)
    with patch.object(SparkContext, "defaultParallelism", PropertyMock(return_value=1)):
        assert fit_and_score(customers.repartition(5), FEW_ROUNDS) == expected
    assert fit_and_score(customers, replace(FEW_ROUNDS, model_seed=43)) != expected
