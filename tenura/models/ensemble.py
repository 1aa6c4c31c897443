"""Vectorized batch scoring with a saved boosted-tree classifier.

Spark ML traverses hundreds of trees per row and searches a sparse vector at every node. The trees have
few distinct split conditions, so a task evaluates each once per batch and then combines the results.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tenura.models.shapley import LOG_ODDS_PER_MARGIN, read_tree_nodes
from tenura.sources.files import Location


@dataclass(frozen=True)
class Ensemble:
    """The trees of a boosted classifier.

    Attributes:
        splits: per tree, (node, left child, right child, (input, threshold)), children before parents.
        steps: per tree, each node's weighted prediction, added to the margin of rows that end there.
    """

    splits: list[list[tuple]]
    steps: list[np.ndarray]

    @classmethod
    def load(cls, model_dir: Location) -> "Ensemble":
        """Load the trees of the Spark ML classifier saved in `model_dir`."""
        splits = defaultdict(list)
        node_values = defaultdict(list)
        for node in sorted(
            read_tree_nodes(model_dir).collect(), key=lambda node: (node.tree, node.id)
        ):
            node_values[node.tree].append(node.tree_weight * node.value)
            if node.left >= 0:
                splits[node.tree].insert(
                    0, (node.id, node.left, node.right, (node.input, node.threshold))
                )
        return cls(
            [splits[tree] for tree in node_values],
            list(map(np.array, node_values.values())),
        )

    def probability(
        self,
        codes_col: str,
        sources: Sequence[tuple[int, int | None]],
        num_features: int,
    ) -> Column:
        """Return the positive-class probability for an array column of `num_features` feature codes.

        `sources` gives each input's feature index and, for a one-hot indicator, its category code.
        """
        trees = list(zip(self.splits, self.steps))
        conditions = {
            condition: sources[condition[0]]
            for splits in self.splits
            for *_, condition in splits
        }
        node_dtype = np.min_scalar_type(max(map(len, self.steps)))

        @F.arrow_udf("double")
        def predict_margin(batch: pa.Array) -> pa.Array:
            values = batch.flatten().to_numpy(zero_copy_only=False)
            features = np.ascontiguousarray(values.reshape(-1, num_features).T)
            right_masks = {}
            for (index, threshold), (feature, code) in conditions.items():
                input_values = (
                    features[feature] if code is None else features[feature] == code
                )
                right_masks[index, threshold] = (input_values > threshold).astype(
                    node_dtype
                )
            margins = np.zeros(len(batch))
            for splits, node_values in trees:
                leaf_ids = list(range(len(node_values)))
                for node, left, right, condition in splits:
                    # Branchless selection of the left or right leaf, several times faster than `np.where`.
                    leaf_ids[node] = leaf_ids[left] ^ (
                        right_masks[condition] * (leaf_ids[left] ^ leaf_ids[right])
                    )
                margins += node_values.take(leaf_ids[0])
            return pa.array(margins)

        return 1 / (1 + F.exp(-LOG_ODDS_PER_MARGIN * predict_margin(codes_col)))
