"""DataFrame utilities shared by the corpus operators."""

import io
import threading
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenura.sources.files import Location
from tenura.sources.scratch import materialize, get_checkpoint_dir

LIBRARY_ARCHIVE = "tenura-tasks.zip"
SAMPLE_HASH_RANGE = 1 << 53
REPEAT_CHUNK_SIZE = 1 << 16

_ship_library_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the session's Python workers via the shared checkpoint directory."""
    with _ship_library_lock:
        if any(name.endswith(LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        # If imported from an archive, the library came via --py-files and is already on the executors.
        if not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        checkpoint_dir = Location(spark, get_checkpoint_dir(spark))
        checkpoint_dir.create_file(LIBRARY_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile((checkpoint_dir / LIBRARY_ARCHIVE).path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a task's rows as dicts, converting one at a time since each can be megabytes in size."""
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols` to avoid name collisions with output columns."""
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def bounded_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Sample at most `limit` rows, selected and ordered by content hash.

    Rows whose hash is far too large to be selected are filtered out first, so little more than the
    sample itself reaches the final merge.
    """
    df = materialize(df)
    row_hash = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(SAMPLE_HASH_RANGE))
    fraction = (1.1 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash < fraction * SAMPLE_HASH_RANGE)
        .orderBy(row_hash)
        .limit(limit)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its positive `count_col` value, adding a zero-based `repeat` index.

    Exploding in two stages keeps the arrays small regardless of the count.
    """
    chunked_df = df.selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {REPEAT_CHUNK_SIZE}L)) AS repeat"
    )
    repeat_expr = f"explode(sequence(repeat, least(repeat + {REPEAT_CHUNK_SIZE}, {count_col}) - 1))"
    return chunked_df.withColumn("repeat", F.expr(repeat_expr))


def row_key(*extra_cols: Column) -> Column:
    """Build a compact, non-null string key from `doc_id` and a hash of `text` and `extra_cols`."""
    return F.concat_ws(
        ":",
        F.col("doc_id").cast("long"),
        F.xxhash64(F.col("text").cast("string"), *extra_cols),
    )


def _unused_column_name(df: DataFrame, name: str) -> str:
    return "_" * max(map(len, df.columns)) + name


def join_decisions(
    documents: DataFrame, join_key: Column, decisions: DataFrame
) -> DataFrame:
    """Join each row of `decisions` (row_key, ...) to its document, with the document columns first.

    Documents are deduplicated by `join_key`. Duplicates are dropped before the shuffle, so heavily
    duplicated rows cause no skew. Decision columns replace document columns of the same name.
    """
    key_col = _unused_column_name(documents, "key")
    row_num_col = _unused_column_name(documents, "turn")
    order_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in documents.columns
        if name != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.struct(*order_cols).cast("string")
    )
    return (
        documents.withColumn(key_col, join_key)
        .withColumn(row_num_col, F.row_number().over(dedup_window))
        .filter(F.col(row_num_col) == 1)
        .drop(row_num_col, *decisions.drop("row_key").columns)
        .join(decisions.withColumnRenamed("row_key", key_col), key_col)
        .drop(key_col)
    )


def repeat_documents(
    documents: DataFrame, join_key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Replicate documents according to `copy_counts` (row_key, copies), preserving their columns."""
    copies_col = _unused_column_name(documents, "copies")
    joined_df = join_decisions(
        documents,
        join_key,
        copy_counts.select("row_key", F.col("copies").alias(copies_col)),
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col(copies_col).cast("int")))
    return joined_df.withColumn(copies_col, exploded_copies).drop(copies_col)
