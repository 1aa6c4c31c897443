"""Convert raw documents to training token IDs: quality filtering, deduplication, mixing, tokenisation.

Each stage takes the Spark session, the previous stage's output, and the input directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tenura import Store
from tenura.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from tenura.llm.pieces import encode_pieces
from tenura.llm.quality import filter_documents_by_score
from tenura.llm.queries import (
    PIECE_MODEL,
    compute_piece_digests,
    train_quality_classifier,
    read_table,
    resolve_tokenizer_path,
)
from tenura.llm.simhash import drop_near_duplicates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows accepted by the quality classifier, unchanged.

    Null text is scored as empty, and duplicate rows get the same result. Without labels, all rows are kept.
    """
    return filter_documents_by_score(
        docs, train_quality_classifier(spark, docs, sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of near duplicates, unchanged.

    Null, empty and blank texts form one group. Exact duplicate rows are also grouped together.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times to match the source weights, preserving IDs and values.

    A null source is treated as a separate source, and null text has a word count of zero.
    """
    return apply_mix(docs, plan_mix(docs, assign_round_robin_weights(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return SentencePiece `ids` and round-trip digests for every row, including duplicates.

    Null and empty texts produce no token IDs. Other columns are dropped.
    """
    return compute_piece_digests(
        encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), round_trip=True), "ids"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, writing each result as Parquet to shared scratch storage."""
    store = Store.scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.table(name).replace(stage(spark, docs, sf_dir))
    return docs
