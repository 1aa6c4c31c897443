"""Tests that batch scoring of boosted trees matches Spark ML's row-by-row probabilities."""

from unittest.mock import patch

import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array

from tenura import Settings
from tenura.functions.expressions import with_expressions
from tenura.models.classifiers import BOOSTED, CLASSIFIER_SPECS, ChurnModel
from tenura.models.preparation import Preparation
from tenura.models.split import ClassSizes
from tenura.plans.features import MODEL_CATEGORIES, MODEL_NUMBERS
from tests.support import collect_by_key

PREPARATION = Preparation(
    dict.fromkeys(MODEL_NUMBERS, 3.0),
    dict.fromkeys(MODEL_CATEGORIES, "a"),
    {name: ["a", "b"] for name in MODEL_CATEGORIES},
)
NUMBERS = "array(0D, 1D, 2D, 3D, 4D, NULL, double('nan'), 0.5D, 2.5D, double('inf'), double('-inf'))"
CATEGORIES = "array('a', 'b', NULL, 'unseen')"


def customers(spark, num_values):
    """Generate customers with numeric features sampled from the first `num_values` entries of `NUMBERS`."""
    return with_expressions(
        spark.range(600, numPartitions=2),
        **{
            name: f"{NUMBERS}[pmod(hash(id, '{name}'), {num_values})]"
            for name in MODEL_NUMBERS
        },
        **{
            name: f"{CATEGORIES}[pmod(hash(id, '{name}'), 4)]"
            for name in MODEL_CATEGORIES
        },
        customer_no="string(id)",
        churn="int(pmod(hash(id), 3) = 0)",
    )


def make_spark_tree_trainer(max_depth):
    def fit(df, preparation, *_):
        booster = GBTClassifier(labelCol="churn", maxIter=2, maxDepth=max_depth, seed=1)
        return booster.fit(preparation.encode(df))

    return fit


@pytest.mark.parametrize(
    "recipe",
    [
        CLASSIFIER_SPECS[BOOSTED],
        make_spark_tree_trainer(0),
        make_spark_tree_trainer(20),
    ],
    ids=["usual", "unsplit", "deep"],
)
def test_batch_scoring_matches_spark_ml_probabilities(spark, store, recipe):
    train_df = customers(spark, 7)
    test_df = customers(spark, 11)
    settings = Settings(boosting_rounds=8)
    model = ChurnModel.fit(
        recipe, train_df, PREPARATION, ClassSizes.of(train_df), settings
    )
    reference_df = model.classifier.transform(PREPARATION.encode(test_df))
    expected = collect_by_key(
        reference_df.select("id", vector_to_array("probability")[1].alias("p")),
        "id",
        "p",
    )
    model.save(store.folder)
    with patch.object(
        GBTClassificationModel,
        "transform",
        side_effect=AssertionError("scored row by row"),
    ):
        scores = collect_by_key(model.score(test_df), "id", "churn_probability")
        reloaded_scores = collect_by_key(
            ChurnModel.load(store.folder).score(test_df.repartition(3)),
            "id",
            "churn_probability",
        )
    assert scores == reloaded_scores == pytest.approx(expected, rel=0, abs=1e-14)
