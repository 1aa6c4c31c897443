"""Random-access storage for a tokenized corpus in grammar-compressed shards.

A folder holds two Parquet tables, so writes use Spark's commit protocol on any supported file system.
`shards` has one row per shard of about a million tokens, with its document ids, their token counts and
its grammar as little-endian binaries (32-bit terminals and lengths; rules and sequence with
`symbol_bytes` per symbol). `index` holds each shard's start offset in the corpus. It is written last,
so its presence marks the folder as complete.
"""

import os
from collections.abc import Iterator
from dataclasses import fields
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.llm.byte_pairs import byte_pair_encoder
from tenura.llm.frames import iter_rows, select_id_and_text, ship_library
from tenura.llm.grammar import Grammar, compress
from tenura.llm.ragged import Ragged, lengths_to_offsets, portions
from tenura.llm.words import iter_text_chunks
from tenura.operators.joins import fits_broadcast, look_up
from tenura.operators.ordering import SLICE_COLUMN, running_totals_from_slices
from tenura.operators.workers import freeze_worker_gc

SHARD_TEXT_BYTES = 4 << 20
TOKEN_BATCH_SIZE = 1 << 18
# A shard id is the task's partition id followed by a per-task counter of this many bits.
TASK_SHIFT = 24
SHARD_SCHEMA = (
    "shard long, tokens long, doc_ids array<long>, doc_tokens array<long>,"
    " symbol_bytes long, terminals binary, rules binary, lengths binary, sequence binary"
)
INDEX_SCHEMA = "shard long, start long, stop long"
# Rows are megabytes each, so use small row groups to bound reader memory and allow shard pruning.
WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def _build_shard_row(
    shard_id: int, doc_ids: pa.Array, token_ids: Ragged
) -> pa.RecordBatch:
    grammar = compress(token_ids.values)
    return pa.record_batch(
        {
            "shard": [shard_id],
            "tokens": [len(token_ids.values)],
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "doc_tokens": [token_ids.lengths],
            "symbol_bytes": [grammar.sequence.itemsize],
            **{
                field.name: [getattr(grammar, field.name).tobytes()]
                for field in fields(grammar)
            },
        }
    )


def _deserialise_grammar(shard: dict) -> Grammar:
    symbol_dtype = f"<u{shard['symbol_bytes']}"
    return Grammar(
        terminals=np.frombuffer(shard["terminals"], "<u4"),
        rules=np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        lengths=np.frombuffer(shard["lengths"], "<u4"),
        sequence=np.frombuffer(shard["sequence"], symbol_dtype),
    )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in iter_rows(batches):
        grammar = _deserialise_grammar(shard)
        offsets = lengths_to_offsets(shard["doc_tokens"])
        for start, end in portions(offsets, TOKEN_BATCH_SIZE):
            bounds = offsets[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"][start:end], pa.int64()),
                    "start": shard["start"] + bounds[:-1],
                    "ids": Ragged(
                        grammar.expand(bounds[0], bounds[-1]), bounds - bounds[0]
                    )
                    .to_binary()
                    .cast("binary"),
                }
            )


class TokenFiles:
    """Reader and writer for a tokenized corpus. Token ids are returned as little-endian 32-bit integers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        ship_library(spark)
        self._spark = spark
        self._shards = f"{folder}/shards"
        self._index = f"{folder}/index"

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        eos_id: int = 0,
        shard_bytes: int = SHARD_TEXT_BYTES,
    ) -> None:
        """Tokenize and write documents by ascending `doc_id`, appending `eos_id` to each. Never overwrites.

        Null or empty text encodes to just `eos_id`, text larger than a shard gets its own shard, and
        invalid UTF-8 is replaced with U+FFFD. Null ids sort last, rows with the same id are ordered by
        text hash, and duplicate rows are preserved. Other columns are ignored.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Each task has one core, so disable the tokenizer's multithreading.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            freeze_worker_gc()
            for chunk_index, (chunk, texts) in enumerate(
                iter_text_chunks(batches, shard_bytes)
            ):
                token_ids = (
                    byte_pair_encoder(tokenizer_json).encode(texts).append(eos_id)
                )
                yield _build_shard_row(
                    chunk["task"][0].as_py() << TASK_SHIFT | chunk_index,
                    chunk["doc_id"],
                    token_ids,
                )

        order_by = [F.asc_nulls_last("doc_id"), F.asc("text_hash")]
        texts = select_id_and_text(documents).withColumn(
            "text_hash", F.xxhash64("text")
        )
        sorted_texts = texts.repartitionByRange(*order_by).sortWithinPartitions(
            *order_by
        )
        prepared = sorted_texts.withColumns(
            {"text": F.make_valid_utf8("text"), "task": F.spark_partition_id()}
        )
        prepared.mapInArrow(build_shards, SHARD_SCHEMA).write.options(
            **WIDE_ROW_PARQUET_OPTIONS
        ).parquet(self._shards)

        partition_id = F.shiftright("shard", TASK_SHIFT).alias(SLICE_COLUMN)
        shard_sizes = self._read(self._shards, SHARD_SCHEMA).select(
            "shard", "tokens", partition_id
        )
        index = running_totals_from_slices(
            shard_sizes, [F.col("shard")], {"stop": "tokens"}
        )
        index.selectExpr("shard", "stop - tokens AS start", "stop").write.parquet(
            self._index
        )

    def documents(self) -> DataFrame:
        """Return (doc_id, start, ids) per document, where `start` is its token offset in the corpus."""
        shards = self._located(
            self._read(self._shards, SHARD_SCHEMA),
            self._read(self._index, INDEX_SCHEMA),
        )
        return shards.mapInArrow(
            _decode_documents, "doc_id long, start long, ids binary"
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the token ids at offsets [start, stop), as one row (start, ids) per overlapping shard."""

        def decode_span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in iter_rows(batches):
                read_start = max(start, shard["start"])
                read_stop = min(stop, shard["stop"])
                token_ids = _deserialise_grammar(shard).expand(
                    read_start - shard["start"], read_stop - shard["start"]
                )
                yield pa.record_batch(
                    {"start": [read_start], "ids": [token_ids.tobytes()]}
                )

        overlaps = F.greatest("start", F.lit(start)) < F.least("stop", F.lit(stop))
        index = self._read(self._index, INDEX_SCHEMA).filter(overlaps)
        shard_filter = F.col("shard").between(
            *index.agg(F.min("shard"), F.max("shard")).first()
        )
        shards = self._read(self._shards, SHARD_SCHEMA).filter(shard_filter)
        return self._located(shards, index).mapInArrow(
            decode_span, "start long, ids binary"
        )

    def _read(self, path: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(path)

    def _located(self, shards: DataFrame, index: DataFrame) -> DataFrame:
        return look_up(shards, index, "shard", fits_broadcast(index))
