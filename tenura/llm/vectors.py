"""Shared helpers for exact and approximate vector search: validation, query preparation and top-k merging."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.llm.ragged import Ragged

HIT_KEY_SCHEMA = "query_id long, query_key long, vec_id long"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return (vec_id, embedding) rows with a non-null id and a vector whose components are all finite."""
    all_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    return df.select(F.col("vec_id").cast("long"), "embedding").filter(
        f"vec_id IS NOT NULL AND {all_finite}"
    )


def as_queries(vectors: DataFrame) -> DataFrame:
    """Return distinct (query_id, query_key, query) rows. The key distinguishes vectors that share an id."""
    columns = (
        "vec_id AS query_id",
        "xxhash64(embedding) AS query_key",
        "embedding AS query",
    )
    return vectors.selectExpr(*columns).distinct()


def block_count(num_rows: int, rows_per_block: int) -> int:
    """Return the number of blocks needed for `num_rows` rows, with a minimum of one."""
    return max(1, -(-num_rows // rows_per_block))


def hash_to_block(num_blocks: int | Column, *key_cols: str) -> Column:
    """Assign each row to a block by hashing its key columns."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(num_blocks)).cast("int")


def explode_to_all_blocks(num_blocks: int | Column) -> Column:
    """Replicate each row to every block on the other side of the join."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def flatten_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, dimension and value of every vector component."""
    ragged = Ragged.of_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    rows = ragged.owners()
    return (
        rows,
        np.arange(len(rows)) - ragged.offsets[rows],
        ragged.values.astype(np.float64),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each to `width` components."""
    rows, dimensions, values = flatten_vectors(vectors)
    matrix = np.zeros((len(vectors), width))
    in_bounds = dimensions < width
    matrix[rows[in_bounds], dimensions[in_bounds]] = values[in_bounds]
    return matrix


def top_k_per_query(
    queries: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` scores, by query and rank. Ties go to the smaller candidate."""
    order = np.lexsort((candidates, -scores, queries))
    sorted_queries = queries[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k
    ]


def build_hits_table(
    queries: pa.Table,
    query_indices: np.ndarray,
    vec_ids: np.ndarray,
    scores: np.ndarray,
) -> pa.Table:
    """Build one task's partial ranking as (query_id, query_key, vec_id, score) rows."""
    hits = queries.select(["query_id", "query_key"]).take(query_indices)
    return hits.append_column("vec_id", pa.array(vec_ids)).append_column(
        "score", pa.array(scores)
    )


def merge_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge partial rankings into the top `k` (query_id, rank, vec_id, score) rows per query.

    Tasks limit their hits to `k` per query before the shuffle.
    """
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked_df = hits.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)
