"""A random forest trained as subforests has the requested tree count and averages over all its trees."""

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors

from tenura.models import forest
from tenura.models.classifiers import FOREST, CLASSIFIER_SPECS


def test_subforest_sizes_shrink_with_row_count_and_preserve_total_trees():
    assert forest.compute_subforest_sizes(300, 60_000) == [300]
    assert forest.compute_subforest_sizes(300, 6_000_000) == [30] * 10
    assert forest.compute_subforest_sizes(300, 4_500_000) == [43] * 6 + [42]
    assert forest.compute_subforest_sizes(300, 10**10) == [25] * 12


def test_subforests_are_sampled_independently_and_merged(spark, monkeypatch):
    train_df = spark.range(0, 300, 1, 2).selectExpr(
        "array(double(id % 7), double(id % 11)) AS inputs",
        "double(id % 7 + pmod(hash(id), 5) > 5) AS label",
    )
    subforests = []
    original_fit = RandomForestClassifier._fit

    def spy_fit(estimator, df):
        subforests.append(original_fit(estimator, df))
        return subforests[-1]

    monkeypatch.setattr(RandomForestClassifier, "_fit", spy_fit)
    monkeypatch.setattr(forest, "GROVE_PAIRS", 300 * 30)
    estimator = RandomForestClassifier(numTrees=62, maxDepth=3, seed=42)
    model = CLASSIFIER_SPECS[FOREST].fit(
        estimator, train_df.withColumn("features", array_to_vector("inputs")), 300
    )

    sizes = [len(subforest.trees) for subforest in subforests]
    assert sizes == [21, 21, 20] and len(model.trees) == 62
    assert (model.getSeed(), model.getMaxDepth()) == (42, 3)
    assert model.totalNumNodes == sum(
        subforest.totalNumNodes for subforest in subforests
    )
    for features in (Vectors.dense(2, 9), Vectors.dense(4, 1)):
        probabilities = [
            subforest.predictProbability(features)[1] for subforest in subforests
        ]
        assert len(set(probabilities)) == 3
        assert np.isclose(
            model.predictProbability(features)[1],
            np.average(probabilities, weights=sizes),
            0,
            1e-12,
        )
