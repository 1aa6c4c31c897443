"""Gradient-boosted trees with logistic loss, in one pass over all training rows per round.

Spark ML's own trainer runs a job and a shuffle for every level of every tree. Here five trees are
pipelined, each one level ahead of the next, and a single job aggregates all their histograms. A tree's
upper splits are thus chosen on residuals that are stale by up to four small updates. Its last splits and all
its leaf values are fitted to the residuals of every earlier tree. The result is a standard Spark ML model.
"""

import json
import math
import pickle
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.expressions import to_aliased_columns
from tenura.models.histograms import (
    SUBSAMPLING_RATE,
    FIXED_POINT_SCALE,
    advanced,
    binned_block,
    leaf_histograms,
)
from tenura.models.shapley import SAVED_PARTS
from tenura.operators.grouping import value_counts
from tenura.operators.ordering import running_totals
from tenura.settings import Settings
from tenura.sources.files import Location
from tenura.sources.literals import create_dataframe
from tenura.sources.scratch import materialize, get_checkpoint_dir

DEPTH = 5
LEARNING_RATE = 0.05
INPUT_SHARE = 0.8
QUANTILES = 32
# Gains per unit of weight below this threshold are rounding error.
MIN_GAIN = 1e-12
# Intervals, in rounds, for re-caching the row margins and for saving them to a reliable checkpoint.
CACHE_ROUNDS, CHECKPOINT_ROUNDS = 20, 100
# Above this many tasks, histograms are pre-aggregated on the executors with treeReduce.
MAX_DIRECT_TASKS = 64

NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>,"
    " rawCount bigint, gain double, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)
WEIGHT_SCHEMA = "_1 int, _2 string, _3 double"

InputSources = Sequence[tuple[int, int | None]]


class _Split(NamedTuple):
    """A split on a binned feature, and the equivalent split on a model input (`input` is -1 if there is none)."""

    feature: int
    code: int
    is_category: bool
    input: int
    threshold: float


def _compute_bin_edges(
    rows: DataFrame, numbers: Sequence[int], churner_weight: float
) -> dict[int, list[float]]:
    """Compute exact weighted quantiles per numeric feature. A value that fills a quantile gets its own bin."""
    columns = {f"number_{feature}": feature for feature in numbers}
    values_df = rows.selectExpr(
        "churn", *(f"codes[{feature}] AS {name}" for name, feature in columns.items())
    )
    weight_expr = (
        f"sum(occurrences * if(churn = 1, {math.ceil(1000 * churner_weight)}L, 1000L))"
    )
    grouped = value_counts(values_df, list(columns), ["churn"]).groupBy(
        "column_name", "value"
    )
    cumulative_df = running_totals(
        grouped.agg(*to_aliased_columns(mass=weight_expr)),
        [F.asc("value")],
        {"reached": "mass"},
        ["column_name"],
    )
    bin_weight = f"(reached_final / {QUANTILES})"
    quantiles_df = cumulative_df.filter(
        f"floor(reached / {bin_weight}) > floor((reached - mass) / {bin_weight})"
    )
    edges = {feature: set() for feature in numbers}
    for name, value, fills_bin in quantiles_df.selectExpr(
        "column_name", "value", f"mass >= {bin_weight}"
    ).collect():
        if math.isfinite(value):
            edges[columns[name]] |= {
                value,
                math.nextafter(value, -math.inf) if fills_bin else value,
            }
    return {feature: sorted(feature_edges) for feature, feature_edges in edges.items()}


class _SplitCandidates:
    """One candidate split per bin, in histogram order."""

    def __init__(
        self,
        num_bins: Sequence[int],
        edges: dict[int, list[float]],
        sources: InputSources,
    ) -> None:
        input_indices = {source: index for index, source in enumerate(sources)}
        self.splits = [
            (
                _Split(
                    feature,
                    code,
                    False,
                    input_indices[feature, None],
                    [*edges[feature], math.inf][code],
                )
                if feature in edges
                else _Split(
                    feature, code, True, input_indices.get((feature, code), -1), 0.5
                )
            )
            for feature, size in enumerate(num_bins)
            for code in range(size)
        ]
        self._inputs = np.array([split.input for split in self.splits])
        self._width = len(sources)
        self._starts = np.cumsum(num_bins)[:-1]
        self._numbers = set(edges)

    def sides(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right child sums of each split, given per-bin sums on the last axis."""
        per_feature = np.split(histograms, self._starts, axis=-1)
        total = per_feature[0].sum(axis=-1, keepdims=True)
        left_sums = [
            hist.cumsum(axis=-1) if i in self._numbers else total - hist
            for i, hist in enumerate(per_feature)
        ]
        left = np.concatenate(left_sums, axis=-1)
        return left, total - left

    def drawn(self, draw: np.random.Generator) -> np.ndarray:
        """Subsample the model inputs for a node and return a mask of the splits that use them."""
        is_sampled = draw.permutation(self._width) < math.ceil(
            INPUT_SHARE * self._width
        )
        return np.append(is_sampled, False)[self._inputs]


@dataclass
class _Tree:
    """A regression tree that tracks each leaf's row count, total weight and weighted residual sum."""

    seeds: tuple[int, int]
    weight: float
    depth: int = 0
    splits: dict[int, _Split] = field(default_factory=dict)
    leaves: dict[int, np.ndarray] = field(default_factory=lambda: {1: np.zeros(3)})

    @property
    def tests(self) -> list[tuple]:
        return [(node, *split[:3]) for node, split in self.splits.items()]

    @property
    def steps(self) -> np.ndarray:
        margin_updates = np.zeros(max(self.leaves) + 1)
        for node, (_, weight, residuals) in self.leaves.items():
            margin_updates[node] = self.weight * residuals / weight
        return margin_updates

    def deepen(
        self,
        histograms: np.ndarray,
        candidates: _SplitCandidates,
        min_leaf_weight: float,
    ) -> None:
        """Refit every leaf to its histograms, and split each last-level leaf on its highest-gain candidate."""
        left, right = candidates.sides(histograms)
        total = left + right
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                left[1]
                * right[1]
                * ((left[2] / left[1] - right[2] / right[1]) / total[1]) ** 2
            )
        row_counts, weights, _ = np.minimum(left, right)
        gains = np.where((row_counts > 0) & (weights >= min_leaf_weight), gains, 0)
        rng = np.random.default_rng([*self.seeds, 0, self.depth])
        leaves = {}
        for leaf_idx, node in enumerate(self.leaves):
            sampled_gains = gains[leaf_idx] * candidates.drawn(rng)
            best = sampled_gains.argmax()
            if node >> self.depth and sampled_gains[best] > MIN_GAIN:
                self.splits[node] = candidates.splits[best]
                leaves |= {
                    2 * node: left[:, leaf_idx, best].copy(),
                    2 * node + 1: right[:, leaf_idx, best].copy(),
                }
            else:
                # With very few rows the subsample can be empty. The tree then predicts zero.
                leaves[node] = (
                    total[:, leaf_idx, 0].copy()
                    if total[0, leaf_idx, 0]
                    else np.array([0.0, 1.0, 0.0])
                )
        self.leaves, self.depth = leaves, self.depth + 1

    def nodes(self) -> Iterator[dict]:
        """Yield the nodes in Spark ML's persistence format. A node's impurity is the variance of its leaf values."""
        stats = {
            node: np.append(leaf, leaf[2] ** 2 / leaf[1])
            for node, leaf in self.leaves.items()
        }
        for node in reversed(self.splits):
            stats[node] = stats[2 * node] + stats[2 * node + 1]
        explained = {
            node: residuals**2 / weight
            for node, (_, weight, residuals, _) in stats.items()
        }
        node_ids = {node: node_id for node_id, node in enumerate(sorted(stats))}
        for node, node_id in node_ids.items():
            (row_count, weight, residuals, sum_squares), split = stats[
                node
            ].tolist(), self.splits.get(node)
            children_explained = sum(
                explained.get(child, 0) for child in (2 * node, 2 * node + 1)
            )
            yield {
                "id": node_id,
                "prediction": residuals / weight,
                "impurity": (sum_squares - explained[node]) / weight,
                "impurityStats": [weight, residuals, sum_squares],
                "rawCount": round(row_count),
                "gain": (
                    max(children_explained - explained[node], 0.0) / weight
                    if split
                    else -1.0
                ),
                "leftChild": node_ids.get(2 * node, -1),
                "rightChild": node_ids.get(2 * node + 1, -1),
                "split": {
                    "featureIndex": split.input if split else -1,
                    "leftCategoriesOrThreshold": [split.threshold] if split else [],
                    "numCategories": -1,
                },
            }


def _aggregate_histograms(
    blocks: RDD, pickled_fn: bytes, *args: Sequence
) -> np.ndarray:
    """Sum the histograms of all blocks.

    The histogram function is passed already pickled, as re-pickling it would take a significant part of a round.
    """
    partials = blocks.mapPartitions(
        lambda partition: pickle.loads(pickled_fn)(partition, *args)
    )
    return (
        partials.reduce(np.add)
        if blocks.getNumPartitions() <= MAX_DIRECT_TASKS
        else partials.treeReduce(np.add)
    )


def _checkpoint_blocks(blocks: RDD, finished: list[tuple], reliable: bool) -> RDD:
    updated_blocks = blocks.map(partial(advanced, finished=finished)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    if reliable:
        updated_blocks.checkpoint()
    updated_blocks.count()
    blocks.unpersist()
    return updated_blocks


def _to_spark_model(
    spark: SparkSession, trees: Sequence[_Tree], width: int, params: dict
) -> GBTClassificationModel:
    """Write the trees in Spark ML's persistence format and load them, the only way to import a trained model."""

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        provenance = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
            "uid": uuid4().hex,
        }
        model_info = {
            "class": f"org.apache.spark.ml.{class_name}",
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(provenance | model_info | extra_fields)

    model_dir = Location(spark, get_checkpoint_dir(spark)) / f"boosted-{uuid4().hex}"
    dimensions = {"numFeatures": width, "numTrees": len(trees)}
    ensemble_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **dimensions
    )
    (model_dir / "metadata").create_text("part-00000", ensemble_metadata)
    tree_metadata = build_metadata(
        "regression.DecisionTreeRegressionModel", {"maxDepth": DEPTH}
    )
    nodes = [
        (tree_id, node) for tree_id, tree in enumerate(trees) for node in tree.nodes()
    ]
    weights = [
        (tree_id, tree_metadata, tree.weight) for tree_id, tree in enumerate(trees)
    ]
    for subdir, rows, schema in zip(
        SAVED_PARTS, (nodes, weights), (NODE_SCHEMA, WEIGHT_SCHEMA)
    ):
        create_dataframe(spark, rows, schema).coalesce(1).write.parquet(
            (model_dir / subdir).path
        )
    return GBTClassificationModel.load(model_dir.path)


def fit_boosted_trees(
    rows: DataFrame,
    sources: InputSources,
    churner_weight: float,
    num_blocks: int,
    settings: Settings,
) -> GBTClassificationModel:
    """Fit the model to rows of `customer_no`, `churn` and feature `codes`. The input is scanned twice.

    `sources` gives each model input's feature and, for an indicator, the code that sets it. Rows are
    sampled by their position in one of `num_blocks` sorted blocks, so the model is reproducible on any cluster.
    """
    spark = rows.sparkSession
    seed = settings.model_seed % (1 << 64)
    edges = _compute_bin_edges(
        rows, [feature for feature, code in sources if code is None], churner_weight
    )
    sorted_df = rows.repartition(num_blocks, "customer_no").sortWithinPartitions(
        "customer_no"
    )
    binned_df = sorted_df.select("codes", "churn").mapInArrow(
        partial(binned_block, edges=edges), "block binary"
    )
    num_tasks = min(num_blocks, spark.sparkContext.defaultParallelism)
    blocks = (
        materialize(binned_df)
        .coalesce(num_tasks)
        .rdd.map(lambda row: pickle.loads(row.block))
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    trees = []
    active_trees = []
    pending_updates = []
    class_weights = np.array([1, churner_weight])
    try:
        max_codes = blocks.map(
            lambda block: [int(bins.max()) for bins in block["bins"]]
        ).reduce(np.maximum)
        class_counts = blocks.map(
            lambda block: np.bincount(block["labels"], minlength=2)
        ).reduce(np.add)
        num_bins = [int(code) + 1 for code in max_codes]
        candidates = _SplitCandidates(num_bins, edges, sources)
        pickled_fn = cloudpickle.dumps(leaf_histograms)
        min_leaf_weight = (
            settings.least_leaf_share * (class_counts * class_weights).sum()
        )
        while len(trees) < settings.boosting_rounds:
            num_started = len(trees) + len(active_trees)
            # The first tree is not pipelined. As in Spark ML, it fits the labels (half its residuals) at weight 1.
            if num_started == 0 or (trees and num_started < settings.boosting_rounds):
                active_trees.append(
                    _Tree((seed, num_started), LEARNING_RATE if trees else 1.0)
                )
            tree_specs = [
                (tree.seeds, tree.tests, list(tree.leaves)) for tree in active_trees
            ]
            class_hists = _aggregate_histograms(
                blocks, pickled_fn, pending_updates, tree_specs, num_bins
            )
            weights, residuals = (class_hists * class_weights[:, None]).sum(axis=2)
            histograms = np.array(
                [
                    class_hists[0].sum(axis=1),
                    weights,
                    residuals / (FIXED_POINT_SCALE if trees else 2 * FIXED_POINT_SCALE),
                ]
            )
            leaf_offsets = np.cumsum([len(tree.leaves) for tree in active_trees])[:-1]
            for tree, tree_hists in zip(
                active_trees, np.split(histograms, leaf_offsets, axis=1)
            ):
                tree.deepen(tree_hists, candidates, min_leaf_weight)
            if active_trees[0].depth < DEPTH:
                continue
            trees.append(active_trees.pop(0))
            pending_updates = [*pending_updates, (trees[-1].tests, trees[-1].steps)]
            if len(pending_updates) == CACHE_ROUNDS and active_trees:
                blocks, pending_updates = (
                    _checkpoint_blocks(
                        blocks, pending_updates, len(trees) % CHECKPOINT_ROUNDS == 0
                    ),
                    [],
                )
    finally:
        blocks.unpersist()
    params = {
        "maxIter": settings.boosting_rounds,
        "lossType": "logistic",
        "impurity": "variance",
        "stepSize": LEARNING_RATE,
        "maxDepth": DEPTH,
        "subsamplingRate": SUBSAMPLING_RATE,
        "featureSubsetStrategy": str(INPUT_SHARE),
        "minWeightFractionPerNode": float(settings.least_leaf_share),
        "seed": settings.model_seed,
    }
    return _to_spark_model(spark, trees, len(sources), params)
