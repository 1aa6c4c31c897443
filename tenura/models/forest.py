"""Random forest training in batches of trees, each fitted on the full training set.

For every row and tree, Spark ML caches the bootstrap sample count and, for several levels, the node ID.
With hundreds of trees that is kilobytes per row, which for a large table is reread from disk at every
level. The trees are independent, so they can be trained as subforests and merged into one Spark ML model.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate
from random import Random
from uuid import uuid4

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from tenura.models.shapley import SAVED_PARTS
from tenura.operators.summaries import union_all
from tenura.sources.files import Location
from tenura.sources.scratch import get_checkpoint_dir

# Budget of (row, tree) pairs cached at once, at about 12 bytes each.
GROVE_PAIRS = 200_000_000
# Every subforest bins the rows again, so always allow this many trees per subforest.
SMALL_SUBFOREST_TREES = 25


def compute_subforest_sizes(trees: int, rows: int) -> list[int]:
    """Split the tree count evenly into as few subforests as the row count allows."""
    num_subforests = math.ceil(trees / max(GROVE_PAIRS // rows, SMALL_SUBFOREST_TREES))
    return [len(range(index, trees, num_subforests)) for index in range(num_subforests)]


def _merge_subforests(
    subforest_dirs: Sequence[Location],
    sizes: Sequence[int],
    seed: int,
    output_dir: Location,
) -> None:
    """Merge saved subforests into one saved model with consecutive tree IDs."""
    spark = output_dir.spark
    metadata = json.loads(
        spark.read.text((subforest_dirs[0] / "metadata").path).first().value
    )
    metadata["paramMap"] |= {"numTrees": sum(sizes), "seed": seed}
    (output_dir / "metadata").create_text(
        "part-00000", json.dumps(metadata | {"numTrees": sum(sizes)})
    )
    for part in SAVED_PARTS:
        dfs_with_offsets = zip(
            (spark.read.parquet((folder / part).path) for folder in subforest_dirs),
            accumulate([0, *sizes]),
        )
        renumbered_dfs = (
            df.withColumn(df.columns[0], df[0] + offset)
            for df, offset in dfs_with_offsets
        )
        union_all(renumbered_dfs).write.parquet((output_dir / part).path)


def fit_forest(
    estimator: RandomForestClassifier, train_df: DataFrame, rows: int
) -> RandomForestClassificationModel:
    """Fit the full forest on `train_df`, which has `rows` rows and is reread for every subforest."""
    sizes = compute_subforest_sizes(estimator.getNumTrees(), rows)
    seed = estimator.getSeed()
    if len(sizes) == 1:
        return estimator.fit(train_df)
    spark, rng = train_df.sparkSession, Random(seed)
    scratch_dir = Location(spark, get_checkpoint_dir(spark)) / f"forest-{uuid4().hex}"
    subforest_dirs = [scratch_dir / f"grove-{index}" for index in range(len(sizes))]
    for subforest_dir, size in zip(subforest_dirs, sizes):
        param_map = {estimator.numTrees: size, estimator.seed: rng.getrandbits(62)}
        estimator.fit(train_df, param_map).save(subforest_dir.path)
    _merge_subforests(subforest_dirs, sizes, seed, scratch_dir / "whole")
    return RandomForestClassificationModel.load((scratch_dir / "whole").path)
