"""Approximate nearest neighbour search by inner product: an IVF index with adaptive dimension scanning.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and
partitioned into equal-sized cells, so a large list spans several cells and small lists share one.
Each query is routed only to the cells of the lists it probes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenura.llm.dimension_scan import BlockedVectors, TopKScan, compute_pruning_bounds
from tenura.llm.frames import bounded_sample, ship_library
from tenura.llm.ragged import Ragged, lengths_to_offsets, run_offsets
from tenura.llm.vectors import (
    HIT_KEY_SCHEMA,
    as_matrix,
    as_queries,
    explode_to_all_blocks,
    build_hits_table,
    merge_hits,
    hash_to_block,
    filter_valid_vectors,
)
from tenura.operators.joins import fits_broadcast, look_up
from tenura.sources.scratch import materialize

ROW_BATCH_SIZE = 1024
PROBE_BATCH_SIZE = 1 << 16
KMEANS_ITERATIONS = 10
CALIBRATION_QUERIES = 512


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building and searching an index.

    Centroids are fitted on at most `sample_rows` distinct vectors, some of which are also used as
    calibration queries. The probe count for all queries is chosen to reach the target `recall` on those
    queries, measured against an exact search of all rows. A candidate is pruned when its partial
    distance is `deviations` standard deviations above the value expected for a qualifying candidate.
    """

    sample_rows: int = 20_000
    recall: float = 0.97
    block_dimensions: int = 16
    deviations: float = 3.0
    cell_rows: int = 16_384
    query_rows: int = 8192
    seed: int = 0


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_valid_vectors(df).filter("exists(embedding, x -> x != 0)")


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _find_nearest_lists(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the top `count` lists for each vector, by descending inner product with their centroids."""
    nearest = np.zeros((len(vectors), count), np.int32)
    for start in range(0, len(vectors), ROW_BATCH_SIZE):
        scores = vectors[start : start + ROW_BATCH_SIZE] @ centroids.T
        top_lists = (
            scores.argmax(axis=1, keepdims=True)
            if count == 1
            else np.argsort(-scores)[:, :count]
        )
        nearest[start : start + ROW_BATCH_SIZE] = top_lists
    return nearest


def _fit_centroids(sample: np.ndarray) -> np.ndarray:
    """Fit about 2 * sqrt(n) centroids with spherical k-means, initialised from the first sample rows."""
    unit_vectors = _l2_normalise(sample)
    centroids = (
        unit_vectors[: 2 * isqrt(len(sample))]
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums, _find_nearest_lists(unit_vectors, centroids, 1)[:, 0], unit_vectors
        )
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _l2_normalise(sums), centroids
        )
    return centroids


def _find_exact_neighbours(
    assigned_df: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> pa.Table:
    """Return (query, list) rows for the top `k` neighbours of each query in a small set, by brute force."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = np.full((len(queries), k), -np.inf)
        top_ids, top_lists = np.zeros((2, *top_scores.shape), np.int64)
        for batch in batches:
            for start in range(0, len(batch), ROW_BATCH_SIZE):
                block = batch.slice(start, ROW_BATCH_SIZE)
                ids = block["vec_id"].to_numpy()
                list_ids = block["list"].to_numpy()
                scores = queries @ as_matrix(block["embedding"], queries.shape[1]).T
                scores[query_ids[:, None] == ids] = -np.inf
                is_better = (scores > top_scores[:, -1:]) | (
                    scores == top_scores[:, -1:]
                ) & (ids < top_ids[:, -1:])
                for query in np.flatnonzero(is_better.any(axis=1)):
                    to_merge = (
                        (top_scores, scores[query]),
                        (top_ids, ids),
                        (top_lists, list_ids),
                    )
                    candidates = [
                        np.append(old[query], new[is_better[query]])
                        for old, new in to_merge
                    ]
                    top_idx = np.lexsort(
                        (candidates[2], candidates[1], -candidates[0])
                    )[:k]
                    top_scores[query], top_ids[query], top_lists[query] = (
                        values[top_idx] for values in candidates
                    )
        hit_idx = np.nonzero(top_scores > -np.inf)
        yield pa.record_batch(
            {
                "query": hit_idx[0],
                "vec_id": top_ids[hit_idx],
                "list": top_lists[hit_idx],
                "score": top_scores[hit_idx],
            }
        )

    hits_df = assigned_df.mapInArrow(
        scan_partition, "query long, vec_id long, list long, score double"
    )
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "list")
    ranked_df = hits_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k).select("query", "list").toArrow()


def _calibrate_probe_count(
    df: DataFrame, query_sample: pa.Table, centroids: np.ndarray, k: int, recall: float
) -> int:
    """Return the minimum number of lists to probe to reach the target `recall` on the calibration queries."""
    if k < 1:
        return len(centroids)
    queries = as_matrix(query_sample["embedding"], centroids.shape[1])
    ground_truth = _find_exact_neighbours(
        df, query_sample["vec_id"].to_numpy(), queries, k
    )
    list_ranks = np.argsort(_find_nearest_lists(queries, centroids, len(centroids)))
    probe_ranks = list_ranks[
        ground_truth["query"].to_numpy(), ground_truth["list"].to_numpy()
    ]
    return (
        int(np.quantile(probe_ranks, recall, method="higher")) + 1
        if len(probe_ranks)
        else len(centroids)
    )


@dataclass(frozen=True)
class _IndexLayout:
    """Index metadata sent to tasks. Its size is bounded by the sample size, regardless of the dataset size."""

    centroids: np.ndarray
    rotation: np.ndarray
    list_offsets: np.ndarray
    probes: int
    settings: IndexConfig

    def route(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return one row per query and target `cell`, with the `lists` to probe in that cell."""
        sizes = np.diff(self.list_offsets)
        ranks = np.arange(len(self.centroids))
        nearest = _find_nearest_lists(
            as_matrix(queries["query"], len(self.rotation)), self.centroids, len(ranks)
        )
        # Probe beyond the calibrated number of lists until there are enough candidates.
        preceding_candidates = np.cumsum(sizes[nearest], axis=1) - sizes[nearest]
        is_probed = (ranks < self.probes) | (preceding_candidates <= 2 * k)
        targets = self._cells_of_lists().take(nearest[is_probed])
        query_idx = np.nonzero(is_probed)[0][targets.owners()]
        list_ids = nearest[is_probed][targets.owners()]

        routing_keys = targets.values * len(queries) + query_idx
        order = np.argsort(routing_keys, kind="stable")
        probed_lists = Ragged(list_ids[order], run_offsets(routing_keys[order]))
        cells, row_idx = np.divmod(
            routing_keys[order][probed_lists.offsets[:-1]], len(queries)
        )
        routed = queries.take(row_idx).append_column("cell", pa.array(cells))
        return routed.append_column("lists", probed_lists.to_lists())

    def _cells_of_lists(self) -> Ragged:
        starts = self.list_offsets[:-1]
        ends = self.list_offsets[1:]
        first = starts // self.settings.cell_rows
        last = (ends - 1) // self.settings.cell_rows
        return Ragged.of_spans(
            np.arange(last[-1] + 1), first, (last - first + 1) * (ends > starts)
        )

    def scan(self, query_table: pa.Table, vector_table: pa.Table, k: int) -> pa.Table:
        """Return the top `k` hits for each query within one cell."""
        dim = len(self.rotation)
        block_dim = self.settings.block_dimensions
        query_table = query_table.sort_by("query_id")
        vector_table = vector_table.sort_by("vec_id")

        def to_blocked_vectors(
            ids: pa.ChunkedArray, vectors: pa.ChunkedArray
        ) -> BlockedVectors:
            return BlockedVectors(
                ids.to_numpy(), as_matrix(vectors, dim), self.rotation, block_dim
            )

        queries = to_blocked_vectors(query_table["query_id"], query_table["query"])
        candidates = to_blocked_vectors(
            vector_table["vec_id"], vector_table["embedding"]
        )
        scan = TopKScan(
            queries,
            candidates,
            compute_pruning_bounds(dim, block_dim, self.settings.deviations),
            k,
        )
        list_ids = vector_table["list"].to_numpy()
        probed_lists = Ragged.of_lists(query_table["lists"].combine_chunks())
        probe_query_idx = probed_lists.owners()
        for list_id in np.unique(list_ids):
            scan.probe(
                probe_query_idx[probed_lists.values == list_id],
                np.flatnonzero(list_ids == list_id),
            )
        query_idx, candidate_idx, scores = scan.ranking()
        return build_hits_table(
            query_table, query_idx, candidates.ids[candidate_idx], scores
        )


@dataclass(frozen=True)
class NeighbourIndex:
    """An IVF index: one (vec_id, embedding, list, cell) row per searchable vector, plus the list layout.

    Inputs must have the columns (vec_id, embedding); other columns are ignored. Rows with a null id, a
    null or zero vector, or a null or non-finite component are excluded. Shorter vectors are zero-padded.
    """

    rows: DataFrame
    layout: _IndexLayout

    @classmethod
    def build(
        cls, df: DataFrame, k: int, config: IndexConfig = IndexConfig()
    ) -> "NeighbourIndex":
        """Build an index over all vectors, calibrated for searches of about `k` neighbours."""
        ship_library(df.sparkSession)
        df = _filter_nonzero_vectors(df)
        dim = df.agg(F.max(F.size("embedding"))).first()[0] or 1
        # Deduplicate before sampling: duplicates match in the first list and would bias the probe count down.
        distinct_df = (
            df.groupBy("embedding")
            .agg(F.min("vec_id").alias("vec_id"))
            .select(*df.columns)
        )
        sample_table = bounded_sample(
            distinct_df, config.sample_rows, config.seed
        ).toArrow()
        sample = as_matrix(sample_table["embedding"], dim)
        centroids = _fit_centroids(sample)

        @F.arrow_udf("int")
        def nearest_list(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                _find_nearest_lists(as_matrix(embeddings, dim), centroids, 1)[:, 0]
            )

        assigned_df = materialize(df.withColumn("list", nearest_list("embedding")))
        list_sizes = dict(assigned_df.groupBy("list").count().collect())
        offsets = lengths_to_offsets(
            [list_sizes.get(list_id, 0) for list_id in range(len(centroids))]
        )
        start, end = (F.lit(offsets)[F.col("list") + shift] for shift in (0, 1))
        cell = F.floor(
            (start + F.pmod(F.xxhash64("vec_id", "embedding"), end - start))
            / config.cell_rows
        )
        rotation = np.linalg.qr(
            np.random.default_rng(config.seed).normal(size=(dim, dim))
        ).Q
        probes = _calibrate_probe_count(
            assigned_df,
            sample_table[-CALIBRATION_QUERIES:],
            centroids,
            k,
            config.recall,
        )
        return cls(
            assigned_df.withColumn("cell", cell),
            _IndexLayout(centroids, rotation, offsets, probes, config),
        )

    def search(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Return (query_id, rank, vec_id, score) rows for each query's top `k` hits, or all if there are fewer.

        The score is the exact inner product of the input vectors. Ties are broken by ascending id, and
        candidates with the query's own id are excluded. Duplicate candidates are ranked separately,
        while duplicate queries produce a single set of results.
        """
        layout = self.layout
        queries_df = materialize(as_queries(_filter_nonzero_vectors(queries_df)))
        max_fanout = (
            len(layout.centroids)
            + int(layout.list_offsets[-1]) // layout.settings.cell_rows
        )
        batch_size = max(1, PROBE_BATCH_SIZE // max_fanout)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), batch_size):
                    yield layout.route(batch.slice(start, batch_size), k)

        def scan_cell(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            return layout.scan(query_table, vector_table, k)

        routed_df = queries_df.mapInArrow(
            route_queries, f"{queries_df.schema.toDDL()}, cell long, lists array<int>"
        )
        # Replicate each cell once per block of queries routed to it.
        required_blocks = F.ceil(F.count("*") / layout.settings.query_rows).cast("int")
        block_counts_df = materialize(
            routed_df.groupBy("cell").agg(required_blocks.alias("blocks"))
        )
        can_broadcast = fits_broadcast(block_counts_df)
        num_blocks = F.col("blocks")
        routed_df, index_df = (
            look_up(df, block_counts_df, "cell", can_broadcast)
            for df in (routed_df, self.rows)
        )
        query_blocks_df = routed_df.withColumn(
            "block", hash_to_block(num_blocks, "query_id", "query_key")
        )
        replicated_df = index_df.withColumn("block", explode_to_all_blocks(num_blocks))
        cogrouped = query_blocks_df.groupBy("cell", "block").cogroup(
            replicated_df.groupBy("cell", "block")
        )
        return merge_hits(
            cogrouped.applyInArrow(scan_cell, f"{HIT_KEY_SCHEMA}, score double"), k
        )
