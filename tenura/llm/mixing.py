"""Weighted source mixing using balanced sampling.

If a source's target is 2.3 times its size, each document is included twice, plus a third time with
probability 0.3. The cube method samples that extra copy so that the source's word count and document
count both match their expected values. It runs in hash-partitioned cells of bounded size. Each cell
passes up to two undecided documents to the next level, until one cell per source remains and runs
the landing phase.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.llm import cube
from tenura.llm.frames import (
    select_id_and_text,
    repeat_documents,
    repeat_rows,
    row_key,
    ship_library,
)
from tenura.llm.words import WORD_PATTERN
from tenura.operators.joins import fits_broadcast, look_up
from tenura.operators.ordering import add_row_numbers
from tenura.sources.scratch import materialize

MAX_EPOCHS = 3
CELL_ROWS = 4096
UNIT_SORT_KEYS = [
    (name, "ascending") for name in ("row_key", "size", "copies", "chance")
]


def _source_key() -> Column:
    """Build a non-null string key that sorts sources by code point, nulls last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    ).alias("source_key")


def assign_round_robin_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return (source, weight) rows, assigning `cycle` round-robin in code point order, nulls last."""
    sources = materialize(documents.select("source", _source_key()).distinct())
    cycle_idx = ((F.col("rank") - 1) % len(cycle)).cast("int")
    weight = F.lit([float(value) for value in cycle])[cycle_idx]
    return add_row_numbers(sources, [F.col("source_key")], "rank").select(
        "source", weight.alias("weight")
    )


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap to the others."""
    grouped_weights = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        _source_key()
    )
    sources = materialize(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("units"))
        .join(
            grouped_weights.agg(F.max("weight").cast("double").alias("weight")),
            "source_key",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    num_capped = -1
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        state = sources.agg(
            F.count_if(is_capped).alias("full"),
            (
                F.sum("source_size") * share
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("words_left"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("weight_left"),
        ).first()
        if state.full <= num_capped or not state.weight_left:
            target = F.least(cap, F.col("weight") * words_per_weight)
            return sources.withColumn("target", target).drop("weight")
        num_capped = state.full
        words_per_weight = state.words_left / state.weight_left


def _sample_cells(cells_df: DataFrame, seed: tuple[int, ...]) -> DataFrame:
    """Run the flight phase on each cell, plus the landing phase on each source's final cell.

    Sampling is deterministic given the seed and the cell's rows.
    """

    def sample_cell(units: pa.Table) -> pa.Table:
        units = units.sort_by(UNIT_SORT_KEYS)
        rng = np.random.default_rng([*seed, *units["row_key"][0].as_py().encode()])
        sizes = units["size"].to_numpy()
        inclusion_probs = cube.run_flight_phase(units["chance"].to_numpy(), sizes, rng)
        if units["cells"][0].as_py() == 1:
            inclusion_probs = cube.run_landing_phase(inclusion_probs, sizes)
        return units.set_column(
            units.column_names.index("chance"), "chance", pa.array(inclusion_probs)
        )

    return cells_df.groupBy("source_key", "cell").applyInArrow(
        sample_cell, cells_df.schema
    )


def _sample_levels(
    units: DataFrame, max_units: int, cell_rows: int, seed: int
) -> DataFrame:
    decided_dfs = []
    while True:
        cell = F.pmod(F.xxhash64("serial", F.lit(len(decided_dfs))), "cells")
        cells_df = units.withColumn(
            "cells", F.ceil(F.col("units") / cell_rows)
        ).withColumn("cell", cell)
        sampled_df = _sample_cells(cells_df, (seed, len(decided_dfs)))
        if max_units <= cell_rows:
            return reduce(DataFrame.unionByName, decided_dfs, sampled_df)
        sampled_df = materialize(sampled_df)
        decided_dfs.append(sampled_df.filter("chance IN (0, 1)"))
        units = sampled_df.filter("chance NOT IN (0, 1)").withColumn(
            "units", cube.NUM_CONSTRAINTS * F.col("cells")
        )
        max_units = cube.NUM_CONSTRAINTS * -(-max_units // cell_rows)


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return one row (doc_id, row_key, size, source_size, target, copies) per document, with sizes in words.

    The word budget is `share` times the corpus size. It is allocated by `weights` (source, weight),
    with each source capped at `max_epochs` times its size. A source deviates from its target by at most
    half its longest document. Null is treated as a regular source, and sources without a positive
    weight get no copies. A null text has zero words. Rows with null or duplicate ids are sampled
    normally, other columns are ignored, and the result does not depend on input partitioning.
    """
    if cell_rows <= 2 * cube.NUM_CONSTRAINTS:
        raise ValueError(f"a cell must hold more than {2 * cube.NUM_CONSTRAINTS} rows")
    ship_library(documents.sparkSession)
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = materialize(
        select_id_and_text(documents, _source_key()).select(
            "doc_id",
            "source_key",
            row_key(F.col("source_key")).alias("row_key"),
            word_count.alias("size"),
        )
    )
    targets = _allocate_source_targets(doc_sizes, weights, share, max_epochs)
    # Salt the hash with the repeat index to spread duplicate rows across cells.
    salted_hash = F.xxhash64("row_key", "repeat")
    indexed_df = repeat_rows(doc_sizes.groupBy(*doc_sizes.columns).count(), "count")
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = (
        look_up(indexed_df, targets, "source_key", fits_broadcast(targets))
        .withColumns(
            {
                "serial": salted_hash,
                "copies": F.floor(epochs),
                "chance": epochs - F.floor(epochs),
            }
        )
        .drop("count", "repeat")
    )
    sampled_df = _sample_levels(
        units, targets.agg(F.max("units")).first()[0] or 0, cell_rows, seed
    )
    copies = F.col("copies") + F.col("chance").cast("long")
    return sampled_df.select(
        "doc_id", "row_key", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating documents according to `plan_mix`, preserving all columns.

    Rows with the same id, text and source are duplicates, and all their copies come from one of them.
    """
    copy_counts = (
        plan.groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    return repeat_documents(documents, row_key(_source_key()), copy_counts)
