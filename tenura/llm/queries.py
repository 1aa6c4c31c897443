"""Queries that run each corpus operator with its production settings on the tables in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.llm.boosting import Forest
from tenura.llm.exact_search import exact_top_k
from tenura.llm.frames import select_id_and_text
from tenura.llm.language_model import score_texts
from tenura.llm.mixing import assign_round_robin_weights, plan_mix
from tenura.llm.neighbours import NeighbourIndex
from tenura.llm.pieces import encode_pieces
from tenura.llm.quality import fit_quality_model, score_quality
from tenura.llm.sharding import shard_documents
from tenura.llm.simhash import find_near_duplicate_groups
from tenura.llm.token_files import TokenFiles
from tenura.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_rules,
)
from tenura.sources.store import Store

NUM_FOLDS = 5
QUALITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1
NUM_SHARDS = 24
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# DuckDB SQL equivalent of `exact_neighbours`, used as an independent reference.
EXACT_NEIGHBOURS_SQL = """
WITH weighted AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.weights, c.weights)::BIGINT AS score
    FROM weighted AS q JOIN weighted AS c ON q.vec_id % 50 = 0 AND q.vec_id != c.vec_id
)
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def in_fold(fold: int) -> Column:
    """Return a predicate for rows whose `doc_id` hashes to `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def train_quality_classifier(
    spark: SparkSession, documents: DataFrame, folder: str
) -> Forest:
    """Train a quality classifier on `documents` and the labels in `folder`, excluding the test fold."""
    train_labels = read_table(spark, folder, "labels").filter(
        ~in_fold(QUALITY_TEST_FOLD)
    )
    return fit_quality_model(documents, train_labels)


def compute_piece_digests(encoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *extra_columns,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    documents = select_id_and_text(read_table(spark, folder, "documents"))
    scored = score_quality(
        documents, train_quality_classifier(spark, documents, folder)
    )
    return scored.select(
        "doc_id", in_fold(QUALITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def language_model_scores(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log probability under the attention model and the word-count model."""
    documents = read_table(spark, folder, "documents")
    return score_texts(
        documents,
        in_fold(LANGUAGE_TEST_FOLD),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot. Balancing is by row count, so growth requires resharding."""
    return shard_documents(
        read_table(spark, folder, "documents"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by URL rule, falling back to a model trained on the rule-labelled pages."""
    pages = read_table(spark, folder, "pages")
    return classify_urls(
        pages, URL_RULES, fit_url_model(label_by_rules(pages, URL_RULES))
    )


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact top 5 neighbours by integer inner product for every 50th vector."""
    vectors = read_table(spark, folder, "embeddings")
    return exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and decoded text."""
    documents = read_table(spark, folder, "documents")
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return compute_piece_digests(encode_pieces(documents, model_path, round_trip=True))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document with source weights 1, 2, 3, 1, ..."""
    documents = read_table(spark, folder, "documents")
    plan = plan_mix(documents, assign_round_robin_weights(documents))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def token_file_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to scratch storage and read back each document's offset, length and checksum."""
    token_files = TokenFiles(spark, Store.scratch(spark).folder.path)
    token_files.write(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_dir),
    )
    digest_exprs = ("length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32")
    return token_files.documents().selectExpr("doc_id", "start", *digest_exprs)


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, folder, "embeddings")
    return NeighbourIndex.build(vectors, k=20).search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )
