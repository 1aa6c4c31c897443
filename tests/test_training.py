"""Tests for the train/test split, preprocessing and classifiers, using brute-force references and holdout accuracy."""

import math

import numpy as np
import pandas as pd
import pytest

from tenura import Settings
from tenura.functions.expressions import with_expressions
from tenura.models.classifiers import training_task_count
from tenura.models.split import assign_split, describe_split
from tenura.plans.features import MODEL_CATEGORIES, MODEL_NUMBERS
from tenura.plans.modelling import MODELLING_TABLE
from tests.support import collect_by_key


def as_pandas(df):
    return df.toArrow().to_pandas().set_index("customer_no").sort_index()


def reference_encode_features(customers_pdf, train_pdf):
    """Impute and one-hot encode features for all customers, fitting only on the training rows."""
    features = {
        name: customers_pdf[name].fillna(train_pdf[name].median())
        for name in MODEL_NUMBERS
    }
    for name in MODEL_CATEGORIES:
        imputed = customers_pdf[name].fillna(train_pdf[name].mode().min())
        for value in train_pdf[name].dropna().unique():
            features[
                f"{name}_{value if isinstance(value, str) else str(value).lower()}"
            ] = (imputed == value)
    return pd.DataFrame(features).astype(float)


def roc_auc(scores_pdf):
    num_churners = scores_pdf.churn.sum()
    rank_sum = scores_pdf.churn_probability.rank()[scores_pdf.churn == 1].sum()
    return (rank_sum - num_churners * (num_churners + 1) / 2) / (
        num_churners * (len(scores_pdf) - num_churners)
    )


def test_split_is_exactly_stratified_and_independent_of_row_order(spark):
    customers_df = with_expressions(
        spark.range(1011), customer_no="string(id)", churn="int(id % 10 = 3)"
    )
    split_pdf = as_pandas(describe_split(assign_split(customers_df)))
    test_pdf = split_pdf[split_pdf.split == "test"]
    assert test_pdf.churn.value_counts().to_dict() == {0: 182, 1: 20}
    assert 400 < test_pdf.index.astype(int).to_numpy().mean() < 600
    assert split_pdf.loc["3"].iloc[2:].tolist() == [81, 20, 809 / 162, 728 / 81]
    assert split_pdf.loc["4"].iloc[2:].tolist() == [728, 182, 809 / 1456, 1]

    reordered_df = customers_df.orderBy("id", ascending=False).repartition(5)
    assignments = split_pdf.split.to_dict()
    assert (
        collect_by_key(assign_split(reordered_df), "customer_no", "split")
        == assignments
    )
    assert (
        collect_by_key(
            assign_split(customers_df, Settings(seed=1)), "customer_no", "split"
        )
        != assignments
    )


def test_training_task_count_scales_with_row_count():
    assert [
        training_task_count(num_rows) for num_rows in (1, 4000, 4001, 10**7, 10**11)
    ] == [1, 2, 3, 100, 10_000]
