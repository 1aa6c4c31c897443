"""Test exact and approximate vector search against a brute-force reference."""

import math
from collections import Counter

import numpy as np
import pytest

from tenura.llm import queries
from tenura.llm.dimension_scan import BlockedVectors, TopKScan, compute_pruning_bounds
from tenura.llm.exact_search import exact_top_k
from tenura.llm.frames import bounded_sample
from tenura.llm.neighbours import IndexConfig, NeighbourIndex
from tests.llm.corpus import to_multiset, documents
from tests.support import assert_same_rows, run_duckdb_query

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (900, None),
    (905, [1.0, None]),
    (910, [math.nan]),
    (915, [math.inf, 1.0]),
    (None, [9.0]),
]


def edge_case_vectors():
    """Return sparse vectors with ties, mixed dimensions, a duplicate row and two vectors sharing an ID."""
    rng = np.random.default_rng(0)
    rows = list(
        enumerate(
            (rng.normal(size=(60, 6)).round(1) * (rng.random((60, 6)) < 0.6)).tolist()
        )
    )
    return [
        *rows,
        rows[5],
        (10, [2.0]),
        (70, []),
        (75, [0.0]),
        (80, rows[1][1]),
        (-5, [0.1] * 8),
    ]


def brute_force_top_k(rows, k, transform=float, query_id_step=5):
    hits = Counter()
    for query_id, query in {
        (vec_id, tuple(vector))
        for vec_id, vector in rows
        if vec_id % query_id_step == 0
    }:
        candidates = []
        for vec_id, vector in rows:
            score = transform(0)
            for a, b in zip(query, vector):
                score += transform(a) * transform(b)
            candidates += [(-score, vec_id)] * (vec_id != query_id)
        hits.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        )
    return hits


@pytest.mark.parametrize(
    ("k", "query_rows", "candidate_rows"), [(5, 4, 9), (100, 99, 99)]
)
def test_exact_search_matches_brute_force_across_block_sizes(
    spark, k, query_rows, candidate_rows
):
    df = documents(spark, edge_case_vectors() + INVALID_VECTORS, VECTOR_SCHEMA)
    hits_df = exact_top_k(
        df.filter("vec_id % 5 = 0"), df, k, 256, query_rows, candidate_rows
    )
    assert to_multiset(hits_df) == brute_force_top_k(
        edge_case_vectors(), k, lambda x: math.floor(256 * x)
    )


def test_large_scores_are_exact_and_saturate_on_overflow(spark):
    df = documents(
        spark,
        [(0, [1e7 + 0.5]), (1, [1e7 + 0.25]), (2, [1e300]), (3, [-1e30])],
        VECTOR_SCHEMA,
    )
    hits = exact_top_k(df.filter("vec_id = 0"), df, 5).orderBy("rank").collect()
    assert [row.score for row in hits] == [
        2**63 - 1,
        2_560_000_128 * 2_560_000_064,
        1 - 2**63,
    ]


def test_exact_neighbours_match_reference_sql(spark, sample_folder):
    actual = queries.exact_neighbours(spark, sample_folder).toArrow()
    assert_same_rows(
        actual, run_duckdb_query(sample_folder, queries.EXACT_NEIGHBOURS_SQL)
    )


def test_small_index_matches_brute_force(spark):
    df = documents(spark, edge_case_vectors() + INVALID_VECTORS, VECTOR_SCHEMA)
    index = NeighbourIndex.build(df, 5, IndexConfig(cell_rows=16, query_rows=6))
    nonzero_rows = [
        (vec_id, vector) for vec_id, vector in edge_case_vectors() if any(vector)
    ]
    assert to_multiset(
        index.search(df.filter("vec_id % 5 = 0"), 100)
    ) == brute_force_top_k(nonzero_rows, 100)


def test_sampled_index_maintains_recall_and_balances_cells_under_skew(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 48)) * rng.uniform(0.5, 2, (6000, 1))
    vectors[4000:] = vectors[7]
    df = documents(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = NeighbourIndex.build(df, 20, IndexConfig(sample_rows=1500, cell_rows=1000))
    cell_sizes = dict(index.rows.groupBy("cell").count().collect())
    assert sum(cell_sizes.values()) == 6000 and max(cell_sizes.values()) < 1150

    scores = vectors[:4000:20] @ vectors.T
    scores[np.arange(200), np.arange(200) * 20] = -np.inf
    top_k_thresholds = np.sort(scores)[:, -20]
    hits = index.search(df.filter("vec_id % 20 = 0 AND vec_id < 4000"), 20).collect()
    assert [row.score for row in hits] == pytest.approx(
        [scores[query_id // 20, vec_id] for query_id, _, vec_id, _ in hits]
    )
    assert len({(row.query_id, row.vec_id) for row in hits}) == 200 * 20
    assert (
        np.mean(
            [row.score >= top_k_thresholds[row.query_id // 20] - 1e-9 for row in hits]
        )
        >= 0.93
    )


def compute_recall(index, df, vectors, ids, query_indices):
    scores = np.where(
        ids[query_indices, None] == ids, -np.inf, vectors[query_indices] @ vectors.T
    )
    top_k_thresholds = dict(zip(ids[query_indices].tolist(), np.sort(scores)[:, -20]))
    hits = index.search(df.filter(df.vec_id.isin(*top_k_thresholds)), 20).collect()
    return sum(row.score >= top_k_thresholds[row.query_id] - 1e-9 for row in hits) / (
        20 * len(query_indices)
    )


def test_maintains_recall_with_heavily_duplicated_row(spark):
    vectors = np.random.default_rng(3).normal(size=(4000, 32))
    distinct_df = documents(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA).select(
        "vec_id", "embedding"
    )
    # Duplicates of this row would fill the last 600 positions of a 1,500-row sample.
    ids = np.r_[
        np.arange(4000),
        np.full(2000, bounded_sample(distinct_df, 901).collect()[-1].vec_id),
    ]
    df = documents(spark, zip(ids.tolist(), vectors[ids].tolist()), VECTOR_SCHEMA)
    index = NeighbourIndex.build(df, 20, IndexConfig(sample_rows=1500))
    assert index.rows.count() == 6000
    assert compute_recall(index, df, vectors[ids], ids, np.arange(0, 4000, 20)) >= 0.95


def test_maintains_recall_when_most_ids_share_one_vector(spark):
    vectors = np.random.default_rng(4).normal(size=(12_000, 16))
    vectors[300:] = vectors[299]
    df = documents(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = NeighbourIndex.build(df, 20, IndexConfig(sample_rows=1500))
    assert compute_recall(index, df, vectors, np.arange(12_000), np.arange(200)) >= 0.95


def test_scan_prunes_most_candidates_and_maintains_recall():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(20, 64)).repeat(100, axis=0) + rng.normal(
        0, 0.3, (2000, 64)
    )
    vectors = rng.permutation(vectors)
    rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    query_vectors = BlockedVectors(-1 - np.arange(30), vectors[:30], rotation, 16)
    scan = TopKScan(
        query_vectors,
        BlockedVectors(np.arange(2000), vectors, rotation, 16),
        compute_pruning_bounds(64, 16, 3),
        k=5,
    )
    scan.probe(np.arange(30), np.arange(2000))
    assert scan.blocks_read < 0.4 * 30 * 2000 * 4
    true_top_k = np.argsort(-vectors[:30] @ vectors.T)[:, :5]
    assert (
        np.mean(
            [vec_id in true_top_k[query] for query, vec_id, _ in zip(*scan.ranking())]
        )
        >= 0.97
    )


def test_search_returns_no_hits_without_candidates(spark):
    for rows in ([], [(0, [1.0]), *INVALID_VECTORS]):
        df = documents(spark, rows, VECTOR_SCHEMA)
        assert exact_top_k(df, df, 5).collect() == []
        assert NeighbourIndex.build(df, 5).search(df, 5).collect() == []
