"""Tests for Shapley values against a brute-force enumeration of all coalitions."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from tenura.models.shapley import TreeExplainer
from tenura.plans.modelling import MODELLING_TABLE
from tenura.sources.literals import create_dataframe

NUM_FEATURES = 6


def expected_output(nodes, node, values, coalition):
    """Return a tree's expected output, averaging over features outside the coalition by training weight."""
    if node.leftChild < 0:
        return node.prediction
    children = nodes[node.leftChild], nodes[node.rightChild]
    outputs = [expected_output(nodes, child, values, coalition) for child in children]
    if node.split.featureIndex in coalition:
        return outputs[
            values[node.split.featureIndex] > node.split.leftCategoriesOrThreshold[0]
        ]
    return np.average(outputs, weights=[child.impurityStats[0] for child in children])


def test_precomputed_shapley_values_match_brute_force(spark, store):
    rng = np.random.default_rng(4)
    x = np.c_[rng.integers(0, 6, (400, NUM_FEATURES - 1)), np.zeros(400)]
    labels = (x[:, 0] * x[:, 1] + x[:, 2] + rng.normal(0, 3, 400) > 9).astype(float)
    rows = zip(x.tolist(), labels.tolist(), (1 + 4 * labels).tolist())
    train_df = create_dataframe(
        spark, rows, "encoded array<double>, label double, weight double"
    )
    booster = GBTClassifier(
        maxIter=3, maxDepth=5, subsamplingRate=0.8, weightCol="weight", seed=1
    )
    model = booster.fit(train_df.withColumn("features", array_to_vector("encoded")))
    folder = store.folder / "classifier"
    model.save(folder.path)
    node_rows = spark.read.parquet((folder / "data").path).collect()
    trees = [
        {r.nodeData.id: r.nodeData for r in node_rows if r.treeID == n}
        for n in range(3)
    ]
    weights = model.treeWeights

    def evaluate_coalition(values, coalition):
        return 2 * np.dot(
            weights, [expected_output(t, t[0], values, coalition) for t in trees]
        )

    def compute_shapley(values, index):
        other_features = set(range(NUM_FEATURES)) - {index}
        return sum(
            (
                evaluate_coalition(values, {*coalition, index})
                - evaluate_coalition(values, coalition)
            )
            / (NUM_FEATURES * math.comb(NUM_FEATURES - 1, size))
            for size in range(NUM_FEATURES)
            for coalition in combinations(other_features, size)
        )

    explainer = TreeExplainer.load(folder)
    threshold_row = [2.5] * NUM_FEATURES
    infinite_row = [math.inf, -math.inf] * 3
    test_df = create_dataframe(
        spark,
        zip([*x[:4].tolist(), threshold_row, infinite_row]),
        "encoded array<double>",
    )
    sources = [(index, None) for index in range(NUM_FEATURES)]
    contributions_df = test_df.select(
        "encoded", explainer.contributions("encoded", sources, NUM_FEATURES)
    )
    assert explainer.base_value == pytest.approx(evaluate_coalition(None, ()))
    for values, actual in contributions_df.collect():
        assert actual == pytest.approx(
            [compute_shapley(values, index) for index in range(NUM_FEATURES)], abs=1e-12
        )
        assert actual[-1] == 0
