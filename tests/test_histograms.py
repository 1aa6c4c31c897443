"""Boosting histograms aggregate every sampled row exactly and with low overhead."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import cloudpickle

from tenura import Settings
from tenura.models import boosting, histograms

SIZES, ROWS = [9, 3, 300, 1, 2], 501
SPLITS = [(1, 0, 3, False), (3, 1, 2, True)]
PARTIAL_TREES = [
    ((7, 1), SPLITS, [2, 6, 7]),
    ((7, 2), SPLITS[:1], [2, 3]),
    ((7, 3), [], [1]),
]


def block(block_id):
    rng = np.random.default_rng(block_id)
    *bins, labels = (
        rng.integers(0, size, ROWS, np.min_scalar_type(size)) for size in [*SIZES, 2]
    )
    return {
        "number": block_id,
        "bins": bins,
        "labels": labels,
        "margins": rng.normal(0, 9, ROWS),
    }


def row_by_row(rows):
    sums = np.zeros((2, 6, 2, sum(SIZES)))
    bin_offsets = np.cumsum([0, *SIZES[:-1]])
    for (seeds, splits, leaves), leaf_offset in zip(PARTIAL_TREES, (0, 3, 5)):
        sample_mask = (
            np.random.default_rng([*seeds, rows["number"] + 1]).random(ROWS, np.float32)
            < 0.8
        )
        for row in np.flatnonzero(sample_mask):
            bins = [int(column[row]) for column in rows["bins"]]
            label = int(rows["labels"][row])
            node = 1
            for parent, feature, split_bin, is_categorical in splits:
                if node == parent:
                    node = 2 * node + (
                        bins[feature] == split_bin
                        if is_categorical
                        else bins[feature] > split_bin
                    )
            sign = 2 * label - 1
            residual = np.rint(
                4
                * histograms.FIXED_POINT_SCALE
                * sign
                / (1 + np.exp(2 * sign * rows["margins"][row]))
            )
            sums[:, leaf_offset + leaves.index(node), label, bin_offsets + bins] += [
                [1],
                [residual],
            ]
    return sums


@pytest.mark.parametrize("rows_per_tally, parts", [(200, 6), (600, 2), (2000, 1)])
def test_batched_aggregation_gives_exact_histograms_per_tree(
    monkeypatch, rows_per_tally, parts
):
    monkeypatch.setattr(histograms, "ROWS_PER_TALLY", rows_per_tally)
    blocks = [block(0), block(1)]
    actual = list(histograms.leaf_histograms(blocks, [], PARTIAL_TREES, SIZES))
    assert len(actual) == parts and (sum(actual) == sum(map(row_by_row, blocks))).all()


def test_max_residuals_do_not_overflow_into_row_counts():
    num_rows = 2 * histograms.ROWS_PER_TALLY
    labels = np.ones(num_rows, np.uint8)
    misclassified = {
        "number": 0,
        "bins": [labels],
        "labels": labels,
        "margins": np.full(num_rows, -50.0),
    }
    counts, residuals = sum(
        histograms.leaf_histograms([misclassified], [], PARTIAL_TREES[2:], [2])
    )
    assert (
        counts.sum()
        == (np.random.default_rng([7, 3, 1]).random(num_rows, np.float32) < 0.8).sum()
    )
    assert (residuals == 4 * histograms.FIXED_POINT_SCALE * counts).all()


def test_histogram_code_is_pickled_once_for_all_rounds(spark, monkeypatch):
    pickler = Mock(wraps=cloudpickle)
    monkeypatch.setattr(boosting, "cloudpickle", pickler)
    df = spark.range(60).selectExpr(
        "id AS customer_no", "int(id > 30) churn", "array(double(id)) codes"
    )
    model = boosting.fit_boosted_trees(
        df, [(0, None)], 1.0, 1, Settings(boosting_rounds=2)
    )
    assert model.getNumTrees == 2 and pickler.dumps.call_count == 1
