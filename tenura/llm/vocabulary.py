"""Language model vocabulary: maps subword ids to embedding rows, output classes and in-class probabilities.

Ids with similar predecessors are clustered into a class, so a class captures the language and the position
in a word, which is what attention can predict. Bigram counts are sparse; all other tables have at most
rows times classes entries.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenura.llm.ragged import run_offsets

SMOOTHING = 0.5
CLUSTERING_PASSES = 20
# Pseudo-count that smooths each row's successor class distribution towards the corpus distribution.
SUCCESSOR_PRIOR_COUNT = 5
# Added to every lift, so that classes which never follow a row do not dominate the logarithms.
LIFT_FLOOR = 0.03


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order. Keys must be non-negative integers."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(int(keys.max(initial=0)))), kind="stable"
    )
    for start, end in pairwise(run_offsets(keys[order]).tolist()):
        yield int(keys[order[start]]), order[start:end]


def _assign_equal_mass_bands(
    mass: np.ndarray, categories: np.ndarray, num_bands: int
) -> np.ndarray:
    """Assign items to `num_bands` bands of roughly equal mass, ordered by category, then by descending mass."""
    order = np.lexsort((-mass, categories))
    bands = np.zeros(len(mass), np.int32)
    bands[order] = (np.cumsum(mass[order]) - mass[order] / 2) / mass.sum() * num_bands
    return bands


@dataclass(frozen=True)
class Rows:
    """Each id's embedding row and log probability within that row, and each row's corpus probability."""

    of_id: np.ndarray
    log_shares: np.ndarray
    mass: np.ndarray
    begins_word: np.ndarray

    @classmethod
    def of_counts(
        cls,
        counts: np.ndarray,
        begins_word: np.ndarray,
        max_dedicated: int | None,
        max_shared: int,
    ) -> "Rows":
        """Assign a dedicated row to every observed id, or to the `max_dedicated` most frequent if set.

        The remaining ids share up to `max_shared` rows.
        """
        mass = (counts + SMOOTHING) / (counts + SMOOTHING).sum()
        num_observed = np.count_nonzero(counts)
        ids_by_count = np.argsort(-counts, kind="stable")
        frequent, rare = np.split(
            ids_by_count,
            [
                (
                    num_observed
                    if max_dedicated is None
                    else min(max_dedicated, num_observed)
                )
            ],
        )
        assignments = np.zeros(len(counts), np.int32)
        assignments[frequent] = np.arange(len(frequent))
        assignments[rare] = len(frequent) + _assign_equal_mass_bands(
            mass[rare], begins_word[rare], max_shared
        )
        _, first_ids, rows = np.unique(
            assignments, return_index=True, return_inverse=True
        )
        row_mass = np.bincount(rows, mass)
        return cls(
            rows.astype(np.int32),
            np.log(mass / row_mass[rows]),
            row_mass,
            begins_word[first_ids],
        )

    def __len__(self) -> int:
        return len(self.mass)

    def pairs(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's flat (previous row, current row) cell index.

        `ids` must hold complete texts, each terminated by the end id.
        """
        rows = self.of_id.take(ids).astype(np.int64)
        return np.roll(rows, 1) * len(self) + rows


@dataclass(frozen=True)
class PairCounts:
    """Sparse bigram counts over `size` rows, keyed by ascending cell indices from `Rows.pairs`."""

    size: int
    cells: np.ndarray
    counts: np.ndarray

    def counts_of(self, cells: np.ndarray) -> np.ndarray:
        """Look up the count of each cell, returning 0 for missing cells."""
        indices = pc.index_in(
            cells, pa.array(self.cells), memory_pool=pa.system_memory_pool()
        )
        return np.append(self.counts, 0).take(indices.fill_null(-1).to_numpy())

    def followers(
        self, classes: np.ndarray, num_classes: int
    ) -> tuple[np.ndarray, ...]:
        """Return the flat indices of non-empty (row, class) cells, with total and distinct successor counts."""
        prev_rows, next_rows = np.divmod(self.cells, self.size)
        cells = prev_rows * num_classes + classes[next_rows]
        distinct_counts = np.bincount(cells)
        nonempty = np.flatnonzero(distinct_counts)
        return (
            nonempty,
            np.bincount(cells, self.counts)[nonempty].astype(np.int64),
            distinct_counts[nonempty],
        )

    def best_classes(self, log_probs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the rows that have predecessors, and the best class for each.

        The best class is the column of `log_probs` that maximises the likelihood of the row's predecessors.
        """
        (prev_rows, next_rows), counts = np.divmod(
            self.cells, self.size
        ), self.counts.astype(log_probs.dtype)
        scores = (
            (row, counts[idx] @ log_probs.take(prev_rows[idx], axis=0))
            for row, idx in iter_group_indices(next_rows)
        )
        return tuple(
            np.array(
                [(row, row_scores.argmax()) for row, row_scores in scores], np.int64
            )
            .reshape(-1, 2)
            .T
        )


class PairSums(Protocol):
    """The bigram aggregations needed to build a vocabulary, regardless of where the counts are stored."""

    def followers(
        self, classes: np.ndarray, num_classes: int
    ) -> tuple[np.ndarray, ...]:
        """See `PairCounts.followers`."""

    def best_classes(self, log_probs: np.ndarray) -> tuple[np.ndarray, ...]:
        """See `PairCounts.best_classes`."""


def _count_successors(
    pairs: PairSums, classes: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct successor counts for each row and class."""
    totals = np.zeros((len(classes), num_classes))
    distinct_counts = np.zeros((len(classes), num_classes), np.int32)
    cells, *cell_counts = pairs.followers(classes, num_classes)
    totals.ravel()[cells], distinct_counts.ravel()[cells] = cell_counts
    return totals, distinct_counts


def _cluster_rows(pairs: PairSums, rows: Rows, num_classes: int) -> np.ndarray:
    """Cluster rows by their predecessor distributions, k-means style, and return each row's class.

    Empty classes are dropped and the rest renumbered, so there can be fewer than `num_classes`.
    """
    classes = _assign_equal_mass_bands(rows.mass, rows.begins_word, num_classes)
    for _ in range(CLUSTERING_PASSES):
        counts = (
            _count_successors(pairs, classes, num_classes)[0]
            + SMOOTHING * rows.mass[:, None]
        )
        observed_rows, best_classes = pairs.best_classes(
            np.log(counts / counts.sum(axis=0)).astype(np.float32)
        )
        if (classes[observed_rows] == best_classes).all():
            break
        classes[observed_rows] = best_classes
    return np.unique(classes, return_inverse=True)[1]


def _log_lifts(class_counts: np.ndarray, class_mass: np.ndarray) -> np.ndarray:
    """Return the smoothed log lift of each class after each row, relative to its corpus probability."""
    smoothed_totals = class_counts.sum(axis=1, keepdims=True) + SUCCESSOR_PRIOR_COUNT
    return np.log(
        (class_counts / class_mass + SUCCESSOR_PRIOR_COUNT) / smoothed_totals
        + LIFT_FLOOR
    )


@dataclass(frozen=True)
class Vocabulary:
    """Class assignments and corpus statistics for subword ids.

    Attributes:
        classes: each id's class.
        class_log_shares: each class's log probability in the corpus.
        usual_shares: each row's unigram probability within its class.
        class_counts: for each row, how often each class follows it.
        class_kinds: for each row, how many distinct rows of each class follow it.
        pairs: the corpus counts of the bigrams in the texts to be scored. Not needed for training.
    """

    rows: Rows
    classes: np.ndarray
    class_log_shares: np.ndarray
    usual_shares: np.ndarray
    class_counts: np.ndarray
    class_kinds: np.ndarray
    end_id: int
    pairs: PairCounts | None = None

    @classmethod
    def of_sums(
        cls, rows: Rows, pairs: PairSums, num_classes: int, end_id: int
    ) -> "Vocabulary":
        """Build a vocabulary from bigram aggregates, leaving its `pairs` field unset."""
        classes = _cluster_rows(pairs, rows, num_classes)
        mass = np.bincount(classes, rows.mass)
        id_classes = classes[rows.of_id].astype(np.int16)
        successor_counts = _count_successors(pairs, classes, len(mass))
        return cls(
            rows,
            id_classes,
            np.log(mass),
            rows.mass / mass[classes],
            *successor_counts,
            end_id
        )

    @classmethod
    def of_pairs(
        cls, rows: Rows, pair_counts: np.ndarray, num_classes: int, end_id: int
    ) -> "Vocabulary":
        """Build a vocabulary that can score any text, from dense bigram counts indexed by `Rows.pairs`."""
        cells = np.flatnonzero(pair_counts)
        pairs = PairCounts(len(rows), cells, pair_counts.take(cells))
        return replace(cls.of_sums(rows, pairs, num_classes, end_id), pairs=pairs)

    @property
    def class_log_lifts(self) -> np.ndarray:
        """The log lift of each successor class, for each row."""
        return _log_lifts(self.class_counts, np.exp(self.class_log_shares))

    def log_shares(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's log probability given its class and the previous id, with Witten-Bell smoothing.

        `ids` must hold complete texts.
        """
        rows = self.rows.of_id.take(ids)
        contexts = np.roll(rows, 1).astype(np.intp) * self.class_counts.shape[
            1
        ] + self.classes.take(ids)
        prior_weight = self.class_kinds.take(contexts) + 1
        counts = self.pairs.counts_of(self.rows.pairs(ids))
        probs = (counts + prior_weight * self.usual_shares.take(rows)) / (
            self.class_counts.take(contexts) + prior_weight
        )
        return np.log(probs) + self.rows.log_shares.take(ids)
