"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Each dimension is a term whose posting list holds the candidates with a nonzero weight. Queries and
candidates are hash-partitioned into blocks of bounded size, and each task processes one pair of
blocks. It accumulates the weighted postings of the query terms into dense score arrays and selects
the top k with a partial sort. A window function then merges the per-block rankings.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenura.llm.frames import ship_library
from tenura.llm.ragged import run_offsets
from tenura.llm.vectors import (
    HIT_KEY_SCHEMA,
    as_queries,
    top_k_per_query,
    block_count,
    flatten_vectors,
    explode_to_all_blocks,
    build_hits_table,
    merge_hits,
    hash_to_block,
    filter_valid_vectors,
)
from tenura.sources.scratch import materialize

CANDIDATE_BLOCK_ROWS = 8192
QUERY_BLOCK_ROWS = 8192
QUERY_BATCH_SIZE = 32
MAX_SCORE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class _Postings:
    """Inverted index of term -> (row indices, weights), with the row count and maximum L2 norm."""

    terms: dict[int, tuple[np.ndarray, np.ndarray]]
    rows: int
    longest: float

    @classmethod
    def invert(cls, vectors: pa.ChunkedArray, scale: float) -> "_Postings":
        rows, terms, values = flatten_vectors(vectors)
        weights = np.floor(values.clip(-MAX_SCORE, MAX_SCORE) * scale)
        nonzero = np.flatnonzero(weights)
        by_term = nonzero[np.argsort(terms[nonzero], kind="stable")]
        posting_lists = filter(len, np.split(by_term, run_offsets(terms[by_term])))
        max_norm = np.bincount(rows, weights**2).max(initial=1) ** 0.5
        return cls(
            {terms[idx[0]]: (rows[idx], weights[idx]) for idx in posting_lists},
            len(vectors),
            max_norm,
        )


def _cast_to_integers(weights: np.ndarray, dtype: type) -> np.ndarray:
    return (
        np.array([int(weight) for weight in weights], object)
        if dtype is object
        else weights.astype(dtype)
    )


def _compute_scores(queries: _Postings, candidates: _Postings) -> np.ndarray:
    """Compute the query-by-candidate score matrix using the narrowest accumulator that cannot overflow."""
    bound = queries.longest * candidates.longest
    dtype = np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object
    scores = np.zeros((candidates.rows, queries.rows), dtype)
    for term in queries.terms.keys() & candidates.terms.keys():
        (query_idx, query_weights), (cand_idx, cand_weights) = (
            queries.terms[term],
            candidates.terms[term],
        )
        factors = np.zeros(queries.rows, dtype)
        factors[query_idx] = _cast_to_integers(query_weights, dtype)
        scores[cand_idx] += np.multiply.outer(
            _cast_to_integers(cand_weights, dtype), factors
        )
    if dtype is object:
        scores = scores.clip(-MAX_SCORE, MAX_SCORE)
    return scores.T.astype(np.int64, order="C")


def _select_top_k(
    scores: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of each query's top `k` scores within the `allowed` mask."""
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(np.where(allowed, scores, -MAX_SCORE), kth, axis=1)[
        :, [kth]
    ]
    query_idx, cand_idx = np.nonzero(allowed & (scores >= threshold))
    top_k = top_k_per_query(query_idx, cand_idx, scores[query_idx, cand_idx], k)
    return query_idx[top_k], cand_idx[top_k]


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256.0,
    query_rows: int = QUERY_BLOCK_ROWS,
    candidate_rows: int = CANDIDATE_BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as (query_id, rank, vec_id, score).

    Both inputs need the columns (vec_id, embedding); others are ignored. Each component x is quantized
    to floor(scale * x), and missing components count as 0. Ties go to the smaller id, and self-matches
    by id are excluded. Rows with a null id, a null vector, or a null or non-finite component are
    dropped. Duplicate candidates are ranked separately, while queries are deduplicated. Scores
    saturate at 64 bits.
    """
    ship_library(queries.sparkSession)
    queries = materialize(as_queries(filter_valid_vectors(queries)))
    candidates = filter_valid_vectors(candidates)
    query_blocks = block_count(queries.count(), query_rows)
    candidate_blocks = block_count(candidates.count(), candidate_rows)

    def search_blocks(query_table: pa.Table, cand_table: pa.Table) -> pa.Table:
        cand_table = cand_table.sort_by("vec_id")
        ids = cand_table["vec_id"].to_numpy()
        postings = _Postings.invert(cand_table["embedding"], scale)
        hits = [build_hits_table(query_table, ids[:0], ids[:0], ids[:0])]
        for start in range(0, len(query_table) if len(ids) else 0, QUERY_BATCH_SIZE):
            batch = query_table.slice(start, QUERY_BATCH_SIZE)
            scores = _compute_scores(_Postings.invert(batch["query"], scale), postings)
            query_idx, cand_idx = _select_top_k(
                scores, batch["query_id"].to_numpy()[:, None] != ids, k
            )
            hits.append(
                build_hits_table(
                    batch, query_idx, ids[cand_idx], scores[query_idx, cand_idx]
                )
            )
        return pa.concat_tables(hits)

    query_block = hash_to_block(query_blocks, "query_id", "query_key")
    candidate_block = hash_to_block(candidate_blocks, "vec_id", "embedding")
    tiled_queries = queries.withColumns(
        {"row": query_block, "column": explode_to_all_blocks(candidate_blocks)}
    )
    tiled_candidates = candidates.withColumns(
        {"row": explode_to_all_blocks(query_blocks), "column": candidate_block}
    )
    tiles = tiled_queries.groupBy("row", "column").cogroup(
        tiled_candidates.groupBy("row", "column")
    )
    return merge_hits(
        tiles.applyInArrow(search_blocks, f"{HIT_KEY_SCHEMA}, score long"), k
    )
