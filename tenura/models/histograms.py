"""Executor-side binning and histogram aggregation for gradient boosting.

A block of training rows holds its partition ID (`number`), one array of `bins` per feature, and the rows'
`labels` and `margins`. A tree is a list of splits (node, feature, bin, is categorical), parents first.
Its root is node 1, and node n has children 2n and 2n + 1.
"""

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from tenura.operators.workers import freeze_worker_gc

SUBSAMPLING_RATE = 0.8
# Residuals are summed in fixed point, so sums do not depend on how blocks are assigned to tasks.
FIXED_POINT_SCALE = 1 << 20
# Features share a joint histogram as long as it has at most this many cells.
MAX_JOINT_CELLS = 256
# Trees being built also share a histogram, up to this many leaf combinations.
MAX_JOINT_LEAVES = 96
# Each accumulator packs the sum of absolute residuals into this many low bits and the row count above them.
RESIDUAL_BITS = 42
ROWS_PER_TALLY = (1 << RESIDUAL_BITS) // (4 * FIXED_POINT_SCALE) - 1
SPLIT_CACHE_SIZE = 64


def binned_block(
    batches: Iterable[pa.RecordBatch], edges: Mapping[int, list]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's binned `codes` and its `churn` as one pickled block. A category's bin is its code."""
    chunks = []
    for batch in filter(len, batches):
        codes = batch["codes"].flatten().to_numpy().reshape(len(batch), -1).T
        bins = [
            np.searchsorted(edges[i], values) if i in edges else values
            for i, values in enumerate(codes)
        ]
        columns = [*bins, batch["churn"].to_numpy()]
        chunks.append(
            [values.astype(np.min_scalar_type(int(values.max()))) for values in columns]
        )
    if chunks:
        *bins, labels = map(np.concatenate, zip(*chunks))
        partition_id = TaskContext.get().partitionId()
        block = {
            "number": partition_id,
            "bins": bins,
            "labels": labels,
            "margins": np.zeros(len(labels)),
        }
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _make_split_evaluator(block: dict) -> Callable[[int, int, bool], np.ndarray]:
    """Return a function that computes a split's right-child row mask, cached because trees share splits."""

    @lru_cache(SPLIT_CACHE_SIZE)
    def evaluate_split(
        feature: int, bin_index: int, is_categorical: bool
    ) -> np.ndarray:
        bins = block["bins"][feature]
        return (bins == bin_index if is_categorical else bins > bin_index).view(
            np.uint8
        )

    return evaluate_split


def _assign_leaves(
    evaluate_split: Callable, splits: Sequence[tuple], leaf_map: Mapping[int, int]
) -> np.ndarray | int:
    """Return each row's leaf ID, remapped if it is in `leaf_map`. A tree without splits gives a scalar."""
    leaf_ids = dict(leaf_map)
    for node, *condition in reversed(splits):
        left, right = (leaf_ids.pop(child, child) for child in (2 * node, 2 * node + 1))
        leaf_ids[node] = evaluate_split(*condition) * (left ^ right)
        leaf_ids[node] ^= left
    return leaf_ids.get(1, 1)


def _compute_margins(
    block: dict, evaluate_split: Callable, finished: Sequence[tuple]
) -> np.ndarray:
    margins = block["margins"].copy()
    for splits, node_values in finished:
        margins += node_values.take(_assign_leaves(evaluate_split, splits, {}))
    return margins


def advanced(block: dict, finished: Sequence[tuple]) -> dict:
    """Return the block with margins updated by the `finished` trees, given as (splits, node values)."""
    return block | {
        "margins": _compute_margins(block, _make_split_evaluator(block), finished)
    }


def _group_dimensions(sizes: Sequence[int], max_cells: int) -> list[dict[int, int]]:
    """Pack dimensions into {index: size} groups whose size product is at most `max_cells` where possible."""
    groups = []
    for dim, size in sorted(enumerate(sizes), key=lambda entry: -entry[1]):
        if group := next(
            (g for g in groups if size * math.prod(g.values()) <= max_cells), None
        ):
            group[dim] = size
        else:
            groups.append({dim: size})
    return groups


def _cells(
    leading_index: np.ndarray, group: Mapping[int, int], codes: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each row's flat cell index in a grid over `leading_index` (0 or 1) and the group's dimensions."""
    cells = leading_index.astype(np.min_scalar_type(2 * math.prod(group.values())))
    for dim, size in group.items():
        cells *= size
        cells += codes[dim]
    return cells.astype(np.intp)


def _marginalise(sums: np.ndarray, group: Mapping[int, int]) -> dict[int, np.ndarray]:
    """Reduce joint sums, indexed by the group's cells on axis 0, to marginal sums for each dimension."""
    marginals = {}
    for dim, size in group.items():
        grid = sums.reshape(size, -1, sums.shape[1])
        marginals[dim], sums = grid.sum(axis=1), grid.sum(axis=0)
    return marginals


class _JointHistograms:
    """Joint histograms of at most `ROWS_PER_TALLY` rows, in which one addition updates several trees."""

    def __init__(self, slot_counts: Sequence[int], bin_counts: Sequence[int]) -> None:
        self.rows = 0
        self._trees = _group_dimensions(slot_counts, MAX_JOINT_LEAVES)
        self._features = _group_dimensions(bin_counts, MAX_JOINT_CELLS)
        *self._starts, self._width = np.cumsum(
            [0, *(2 * math.prod(g.values()) for g in self._features)]
        )
        self._tables = [
            np.zeros(math.prod(g.values()) * self._width, np.int64) for g in self._trees
        ]

    def add(
        self, labels: np.ndarray, residuals: np.ndarray, slots: Sequence, bins: Sequence
    ) -> None:
        """Accumulate row counts and absolute residuals, given each tree's slots and each feature's bins."""
        self.rows += len(labels)
        increments = residuals.astype(np.int64) + (1 << RESIDUAL_BITS)
        indices = np.empty(len(labels), np.intp)
        offsets = [
            _cells(np.zeros_like(labels), tree_group, slots) * self._width
            for tree_group in self._trees
        ]
        for feature_group, start in zip(self._features, self._starts):
            cells = _cells(labels, feature_group, bins)
            for table, offset in zip(self._tables, offsets):
                np.add.at(table[start:], np.add(offset, cells, out=indices), increments)

    def histograms(self) -> np.ndarray:
        """Return row counts and residual sums by leaf, label and bin, excluding each tree's slot 0."""
        by_tree, by_label = {}, ({}, {})
        for tree_group, table in zip(self._trees, self._tables):
            by_tree |= _marginalise(table.reshape(-1, self._width), tree_group)
        by_cell = np.concatenate(
            [by_tree[tree][1:] for tree in sorted(by_tree)]
        ).T.copy()
        for feature_group, group_sums in zip(
            self._features, np.split(by_cell, self._starts[1:])
        ):
            for by_feature, label_sums in zip(by_label, np.split(group_sums, 2)):
                by_feature |= _marginalise(label_sums, feature_group)
        packed = np.stack(
            [np.concatenate([sums[i] for i in sorted(sums)]).T for sums in by_label],
            axis=1,
        )
        counts, residuals = np.divmod(packed, 1 << RESIDUAL_BITS)
        return np.array([counts, residuals * [[-1], [1]]], float, order="C")


def _subsample_mask(seeds: Sequence[int], rows: int) -> np.ndarray:
    """Return a mask of rows whose uniform 24-bit draw is below `SUBSAMPLING_RATE`, compared as integers."""
    bits = (
        np.random.PCG64(seeds)
        .random_raw((rows + 1) // 2)
        .astype("<u8", copy=False)
        .view("<u4")
    )
    return (bits[:rows] < math.ceil(SUBSAMPLING_RATE * (1 << 24)) << 8).view(np.uint8)


def _slots(block: dict, evaluate_split: Callable, tree: tuple) -> np.ndarray:
    """Return each row's 1-based leaf index in a partially built tree, or 0 if the row is not sampled."""
    seeds, splits, leaves = tree
    slots = _assign_leaves(
        evaluate_split, splits, {leaf: slot for slot, leaf in enumerate(leaves, 1)}
    )
    return slots * _subsample_mask([*seeds, block["number"] + 1], len(block["labels"]))


def leaf_histograms(
    blocks: Iterable[dict],
    finished: Sequence[tuple],
    active_trees: Sequence[tuple],
    bin_counts: Sequence[int],
) -> Iterator[np.ndarray]:
    """Yield partial counts and residual sums of the sampled rows, by leaf, label and feature bin.

    `active_trees` are the trees being built, each as (sampling seeds, current splits, current leaves).
    """
    freeze_worker_gc()
    slot_counts = [len(leaves) + 1 for *_, leaves in active_trees]
    accumulator = _JointHistograms(slot_counts, bin_counts)
    for block in blocks:
        labels, evaluate_split = block["labels"], _make_split_evaluator(block)
        residuals = np.rint(
            4
            * FIXED_POINT_SCALE
            / (
                1
                + np.exp(
                    (4.0 * labels - 2)
                    * _compute_margins(block, evaluate_split, finished)
                )
            )
        )
        slots = [_slots(block, evaluate_split, tree) for tree in active_trees]
        for start in range(0, len(labels), ROWS_PER_TALLY):
            get_chunk = itemgetter(slice(start, start + ROWS_PER_TALLY))
            if accumulator.rows + len(get_chunk(labels)) > ROWS_PER_TALLY:
                yield accumulator.histograms()
                accumulator = _JointHistograms(slot_counts, bin_counts)
            accumulator.add(
                get_chunk(labels),
                get_chunk(residuals),
                [*map(get_chunk, slots)],
                [*map(get_chunk, block["bins"])],
            )
    if accumulator.rows:
        yield accumulator.histograms()


# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
