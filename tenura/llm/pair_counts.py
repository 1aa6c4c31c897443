"""Exact distributed counts of all id pairs (bigrams) in the training texts.

As with word counts, each block's distinct pairs are shuffled into buckets, and their corpus-wide counts
are returned to the block. Only aggregates per row and class are collected, so no single process holds
the full table.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.llm.frames import iter_rows
from tenura.llm.ragged import lengths_to_offsets, run_offsets
from tenura.llm.vocabulary import PairCounts, Rows, iter_group_indices
from tenura.llm.word_blocks import WordBlock, pack, unpack
from tenura.sources.scratch import materialize

PART_PAIRS = 1 << 19
PAIRS_SCHEMA = "steps binary, counts binary"


def _pack_pair_counts(keys: np.ndarray, counts: np.ndarray) -> dict:
    return {"steps": pack(np.diff(keys, prepend=0)), "counts": pack(counts)}


def _unpack_pair_counts(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed rows into concatenated pair keys, concatenated counts and per-row offsets."""
    keys = [np.cumsum(unpack(row["steps"]), dtype=np.int64) for row in rows]
    counts = np.concatenate([unpack(row["counts"]).astype(np.int64) for row in rows])
    return np.concatenate(keys), counts, lengths_to_offsets(list(map(len, keys)))


def _count_block_pairs(
    block: WordBlock, vocab_rows: Rows, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pair keys of all texts in a block, with counts from training texts only."""
    flagged_keys = [
        vocab_rows.pairs(texts.values) * 2 + is_training
        for is_training in (False, True)
        for texts in block.subwords(
            np.flatnonzero(block.held_out != is_training), end_id
        )
    ]
    sorted_keys = np.sort(np.concatenate(flagged_keys))
    starts = run_offsets(sorted_keys >> 1)[:-1]
    return sorted_keys[starts] >> 1, np.add.reduceat(sorted_keys & 1, starts)


def _aggregate_bucket(partials: pa.Table) -> pa.Table:
    """Return one row of corpus counts per input block, plus a null-block row with the bucket's pair totals."""
    block_keys, counts, offsets = _unpack_pair_counts(partials.to_pylist())
    keys, inverse = np.unique(block_keys, return_inverse=True)
    totals = np.bincount(inverse, counts).astype(np.int64)
    nonzero_pairs = _pack_pair_counts(keys[totals > 0], totals[totals > 0])
    return pa.table(
        {
            "bucket": pa.repeat(partials["bucket"][0], len(partials) + 1),
            "block": [*partials["block"].to_pylist(), None],
            "seen": [0] * len(partials) + [np.count_nonzero(totals)],
            "steps": [None] * len(partials) + [nonzero_pairs["steps"]],
            "counts": [
                *map(pack, np.split(totals[inverse], offsets[1:-1])),
                nonzero_pairs["counts"],
            ],
        }
    )


def _partition_pairs(
    totals_df: DataFrame, num_buckets: int, num_parts: int, partition_key: Callable
) -> DataFrame:
    """Repartition and materialize the bucketed pairs, co-locating pairs with the same `partition_key`."""

    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            local_keys, counts, _ = _unpack_pair_counts([row])
            keys = local_keys * num_buckets + row["bucket"]
            groups = iter_group_indices(partition_key(keys) % num_parts)
            yield pa.RecordBatch.from_pylist(
                [
                    {"part": part, **_pack_pair_counts(keys[idx], counts[idx])}
                    for part, idx in groups
                ]
            )

    def merge_fragments(fragments: pa.Table) -> pa.Table:
        keys, counts, _ = _unpack_pair_counts(fragments.to_pylist())
        order = np.argsort(keys)
        return pa.Table.from_pylist([_pack_pair_counts(keys[order], counts[order])])

    fragments_df = totals_df.mapInArrow(
        split_by_partition, f"part long, {PAIRS_SCHEMA}"
    )
    return materialize(
        fragments_df.groupBy("part")
        .applyInArrow(merge_fragments, PAIRS_SCHEMA)
        .coalesce(num_parts)
    )


def _map_and_collect(
    df: DataFrame, size: int, func: Callable[[PairCounts], tuple]
) -> tuple[np.ndarray, ...]:
    """Apply `func` to each partition of pairs, then collect and concatenate the resulting integer arrays."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            keys, counts, _ = _unpack_pair_counts([row])
            yield pa.record_batch(
                {"arrays": [list(map(pack, func(PairCounts(size, keys, counts))))]}
            )

    results = [
        map(unpack, row.arrays)
        for row in df.mapInArrow(map_partition, "arrays array<binary>").collect()
    ]
    if not results:
        return func(PairCounts(size, *np.zeros((2, 0), np.int64)))
    return tuple(np.concatenate(arrays).astype(np.int64) for arrays in zip(*results))


@dataclass(frozen=True)
class CorpusPairs:
    """Distributed, corpus-wide counterpart of the in-memory `PairCounts`.

    Attributes:
        answers: (block, bucket, pair_counts) rows with the corpus counts of each block's pairs.
        by_first: all pairs, partitioned by first element to co-locate a vocabulary row's successors.
        by_second: all pairs, partitioned by second element to co-locate a vocabulary row's predecessors.
    """

    size: int
    buckets: int
    answers: DataFrame
    by_first: DataFrame
    by_second: DataFrame

    @classmethod
    def of_blocks(
        cls, blocks_df: DataFrame, vocab_rows: Rows, end_id: int
    ) -> "CorpusPairs":
        """Count pairs using about one bucket per block, which keeps buckets roughly as small as blocks."""
        size = len(vocab_rows)
        # A bucket count coprime with `size` spreads both a row's successors and its predecessors over all buckets.
        num_buckets = next(
            count
            for count in itertools.count(max(blocks_df.count(), 1))
            if gcd(count, size) == 1
        )

        def split_by_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                keys, counts = _count_block_pairs(WordBlock(row), vocab_rows, end_id)
                local_keys, bucket_ids = np.divmod(keys, num_buckets)
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "bucket": bucket,
                            "block": row["block"],
                            **_pack_pair_counts(local_keys[idx], counts[idx]),
                        }
                        for bucket, idx in iter_group_indices(bucket_ids)
                    ]
                )

        partials = blocks_df.mapInArrow(
            split_by_bucket, f"bucket long, block long, {PAIRS_SCHEMA}"
        ).groupBy("bucket")
        aggregated_df = partials.applyInArrow(
            _aggregate_bucket, f"bucket long, block long, seen long, {PAIRS_SCHEMA}"
        )
        aggregated_df = materialize(aggregated_df)
        totals_df = aggregated_df.filter("seen > 0")
        num_parts = 1 + (totals_df.agg(F.sum("seen")).first()[0] or 0) // PART_PAIRS
        return cls(
            size,
            num_buckets,
            aggregated_df.filter("block IS NOT NULL").selectExpr(
                "block", "bucket", "counts AS pair_counts"
            ),
            _partition_pairs(
                totals_df, num_buckets, num_parts, lambda keys: keys // size
            ),
            _partition_pairs(
                totals_df, num_buckets, num_parts, lambda keys: keys % size
            ),
        )

    def followers(self, classes: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
        """Compute `PairCounts.followers` over the whole corpus."""
        return _map_and_collect(
            self.by_first, self.size, lambda pairs: pairs.followers(classes, count)
        )

    def best_classes(self, log_probs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Compute `PairCounts.best_classes` over the whole corpus."""
        log_probs_bc = self.by_second.sparkSession.sparkContext.broadcast(log_probs)
        try:
            return _map_and_collect(
                self.by_second,
                self.size,
                lambda pairs: pairs.best_classes(log_probs_bc.value),
            )
        finally:
            log_probs_bc.destroy()


def get_block_pairs(
    block: WordBlock, vocab_rows: Rows, end_id: int, num_buckets: int, totals: pa.Table
) -> PairCounts:
    """Return a block's pairs with their corpus counts, given its rows from `CorpusPairs.answers`."""
    keys, counts = _count_block_pairs(block, vocab_rows, end_id)
    counts_by_bucket = dict(
        zip(totals["bucket"].to_pylist(), totals["pair_counts"].to_pylist())
    )
    for bucket, idx in iter_group_indices(keys % num_buckets):
        counts[idx] = unpack(counts_by_bucket[bucket])
    return PairCounts(len(vocab_rows), keys, counts)
