"""Exact Shapley values of a saved boosted-tree classifier, on the log-odds scale.

An input outside a coalition is averaged over both branches of its splits by training weight. A leaf's
term is then a product with one factor per input on its path: `satisfied` (0 or 1) for an input in the
coalition, or its `share` of the training weight otherwise. By Owen's multilinear formula, input i gets

    value * (satisfied_i - share_i) * integral over t in [0, 1] of
        the product over j != i of (t * satisfied_j + (1 - t) * share_j).

This depends on a customer only through which of the path's few conditions they satisfy. Each leaf's
values are therefore precomputed, leaves that split on the same few thresholds share one lookup grid,
and the tasks that explain predictions only look up and sum values.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tenura.sources.files import Location

# Spark's boosted classifier converts a margin m to the probability 1 / (1 + exp(-2m)).
LOG_ODDS_PER_MARGIN = 2
# The Parquet datasets in which Spark ML saves an ensemble's nodes and tree weights.
SAVED_PARTS = ("data", "treesMetadata")
# Leaves share a grid as long as their thresholds divide the input space into at most this many cells.
GRID_CELLS = 512


class _PathCondition(NamedTuple):
    """A decision path's bounds on one input, and the fraction of training weight that satisfied them."""

    above: float = -math.inf
    at_most: float = math.inf
    share: float = 1.0


def _iter_leaf_paths(
    nodes: Mapping[int, Row], node: Row, path: dict[int, _PathCondition]
) -> Iterator[tuple[float, dict[int, _PathCondition]]]:
    if node.left < 0:
        yield LOG_ODDS_PER_MARGIN * node.tree_weight * node.value, path
        return
    left, right = nodes[node.left], nodes[node.right]
    lower, upper, share = path.get(node.input, _PathCondition())
    left_share = left.weight / (left.weight + right.weight)
    left_condition = _PathCondition(
        lower, min(upper, node.threshold), share * left_share
    )
    right_condition = _PathCondition(
        max(lower, node.threshold), upper, share * (1 - left_share)
    )
    yield from _iter_leaf_paths(nodes, left, path | {node.input: left_condition})
    yield from _iter_leaf_paths(nodes, right, path | {node.input: right_condition})


def _shapley_table(shares: np.ndarray) -> np.ndarray:
    """Return the Shapley values for a leaf of value 1, by input and bitmask of satisfied conditions."""
    depth = len(shares)
    satisfied = (np.arange(1 << depth) >> np.arange(depth)[:, None]) & 1
    # Gauss-Legendre quadrature is exact for the integrand, a polynomial of degree depth - 1.
    points, weights = np.polynomial.legendre.leggauss(depth // 2 + 1)
    t = (points[:, None, None] + 1) / 2
    factors = t * satisfied + (1 - t) * shares[:, None]
    leave_one_out = factors.prod(axis=1, keepdims=True) / factors
    return (satisfied - shares[:, None]) * np.tensordot(
        weights / 2, leave_one_out, axes=1
    )


def _collect_thresholds(paths: Sequence[tuple]) -> dict[int, list[float]]:
    thresholds = defaultdict(set)
    for index, lower, upper in chain.from_iterable(paths):
        thresholds[index] |= ({lower} - {-math.inf}) | ({upper} - {math.inf})
    return {index: sorted(cuts) for index, cuts in thresholds.items()}


def _group_adjacent_paths(paths: Iterable[tuple]) -> Iterator[list[tuple]]:
    group = []
    for path in paths:
        if (
            group
            and math.prod(
                len(cuts) + 1 for cuts in _collect_thresholds([*group, path]).values()
            )
            > GRID_CELLS
        ):
            yield group
            group = []
        group.append(path)
    if group:
        yield group


def read_tree_nodes(model_dir: Location) -> DataFrame:
    """Read the tree nodes of the Spark ML boosted classifier saved in `model_dir`.

    The node count is bounded by the number and depth of the trees, regardless of the size of the data.
    """
    nodes_df, trees_df = (
        model_dir.spark.read.parquet((model_dir / part).path) for part in SAVED_PARTS
    )
    weights_df = trees_df.toDF("treeID", "metadata", "tree_weight")
    return nodes_df.join(weights_df, "treeID").selectExpr(
        "treeID AS tree",
        "tree_weight",
        "nodeData.id AS id",
        "nodeData.prediction AS value",
        "nodeData.impurityStats[0] AS weight",
        "nodeData.gain AS gain",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS input",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
    )


@dataclass(frozen=True)
class TreeExplainer:
    """Precomputed Shapley lookup tables for the leaves of an ensemble.

    Attributes:
        base_value: the expected log-odds, with every input marginalised out.
        tables: the summed Shapley table for each distinct path, keyed by its
            (input, exclusive lower bound, inclusive upper bound) triples.
    """

    base_value: float
    tables: dict[tuple, np.ndarray]

    @classmethod
    def load(cls, model_dir: Location) -> "TreeExplainer":
        """Build the lookup tables for the Spark ML classifier saved in `model_dir`."""
        trees = defaultdict(dict)
        base_value = 0.0
        tables = {}
        for node in read_tree_nodes(model_dir).collect():
            trees[node.tree][node.id] = node
        for _, nodes in sorted(trees.items()):
            for value, path in _iter_leaf_paths(nodes, nodes[0], {}):
                conditions = sorted(path.items())
                shares = np.array([condition.share for _, condition in conditions])
                base_value += value * shares.prod()
                if conditions:
                    key = tuple(
                        (index, lower, upper) for index, (lower, upper, _) in conditions
                    )
                    tables[key] = tables.get(key, 0) + value * _shapley_table(shares)
        return cls(float(base_value), tables)

    def grids(
        self, sources: Sequence[tuple[int, int | None]]
    ) -> Iterator[tuple[list, dict]]:
        """Merge the tables of adjacent leaves, yielding each grid's splits and per-feature cell values.

        A split is (input, threshold, stride). A row's cell index is the sum of the strides of the
        thresholds it exceeds.
        """
        for paths in _group_adjacent_paths(self.tables):
            thresholds, splits, values, stride = _collect_thresholds(paths), [], {}, 1
            cells = np.arange(math.prod(len(cuts) + 1 for cuts in thresholds.values()))
            for index, cuts in thresholds.items():
                values[index] = np.array([*cuts, math.inf])[
                    cells // stride % (len(cuts) + 1)
                ]
                splits += [(index, cut, stride) for cut in cuts]
                stride *= len(cuts) + 1
            by_feature = {}
            for path in paths:
                satisfied = (
                    (values[index] > lower) & (values[index] <= upper)
                    for index, lower, upper in path
                )
                bitmask = sum(
                    is_satisfied * (1 << bit)
                    for bit, is_satisfied in enumerate(satisfied)
                )
                for (index, _, _), by_bitmask in zip(path, self.tables[path]):
                    feature = sources[index][0]
                    by_feature[feature] = (
                        by_feature.get(feature, 0) + by_bitmask[bitmask]
                    )
            yield splits, by_feature

    def contributions(
        self,
        codes_col: str,
        sources: Sequence[tuple[int, int | None]],
        num_features: int,
    ) -> Column:
        """Return the Shapley values, summed per feature, for an array column of `num_features` feature codes.

        `sources` gives each input's feature index and, for a one-hot indicator, its category code.
        """
        grids = list(self.grids(sources))
        cuts = {(index, cut) for splits, _ in grids for index, cut, _ in splits}
        used_sources = {index: sources[index] for index, _ in cuts}

        @F.arrow_udf("array<double>")
        def compute_contributions(batch: pa.Array) -> pa.Array:
            values = np.nan_to_num(batch.flatten().to_numpy(zero_copy_only=False))
            features = np.ascontiguousarray(values.reshape(-1, num_features).T)
            inputs = {
                index: (
                    features[feature]
                    if code is None
                    else (features[feature] == code).astype(float)
                )
                for index, (feature, code) in used_sources.items()
            }
            shapley_values = np.zeros((num_features, len(batch)))
            right_masks = {
                (index, cut): (inputs[index] > cut).astype(np.int32)
                for index, cut in cuts
            }
            for splits, by_feature in grids:
                cells = sum(
                    right_masks[index, cut] * stride for index, cut, stride in splits
                ).astype(np.intp)
                for feature, by_cell in by_feature.items():
                    shapley_values[feature] += by_cell.take(cells)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * num_features
            return pa.ListArray.from_arrays(offsets, shapley_values.T.ravel())

        return compute_contributions(codes_col)
