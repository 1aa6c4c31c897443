"""Dictionary-encoded corpus blocks of a few megabytes, each with its own word dictionary.

Text is split and tokenised once. Later passes read each block's compressed word indices, and corpus
counts are shuffled per dictionary entry, so even the most frequent word costs one entry per block. No
vocabulary is ever broadcast or collected.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tenura.llm.frames import iter_rows, select_id_and_text
from tenura.llm.pieces import piece_codec
from tenura.llm.ragged import Ragged, lengths_to_offsets, portions, run_offsets
from tenura.llm.words import distinct_words, split_words, iter_text_chunks
from tenura.operators.workers import freeze_worker_gc

BLOCK_BYTES = 6 << 20
WORD_BATCH_SIZE = 1 << 18
PACKED_COLUMNS = (
    "text_words",
    "stream",
    "word_sizes",
    "word_bytes",
    "spelling_sizes",
    "spelling_ids",
    "word_counts",
)
BLOCK_SCHEMA = f"block long, doc_ids array<long>, held_out array<boolean>, {' binary, '.join(PACKED_COLUMNS)} binary"


def pack(numbers: np.ndarray) -> bytes:
    """Downcast non-negative integers to the smallest dtype, then byte-shuffle and compress them."""
    downcast = numbers.astype(
        np.min_scalar_type(int(numbers.max(initial=0))).newbyteorder("<")
    )
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decode an integer array serialised by `pack`."""
    itemsize = packed[0]
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8)
    return (
        np.column_stack(np.split(byte_planes, itemsize)).view(f"<u{itemsize}").ravel()
    )


def _unpack_ragged(row: dict, lengths_col: str, values_col: str) -> Ragged:
    return Ragged(unpack(row[values_col]), lengths_to_offsets(unpack(row[lengths_col])))


class WordBlock:
    """A stored block whose columns are unpacked lazily."""

    def __init__(self, row: dict) -> None:
        self._row = row

    @cached_property
    def held_out(self) -> np.ndarray:
        """A boolean mask of the texts excluded from training."""
        return np.array(self._row["held_out"])

    @cached_property
    def texts(self) -> Ragged:
        """Each text's words, as dictionary indices."""
        return _unpack_ragged(self._row, "text_words", "stream")

    @cached_property
    def spellings(self) -> Ragged:
        """The subword ids of each dictionary entry."""
        return _unpack_ragged(self._row, "spelling_sizes", "spelling_ids")

    @cached_property
    def word_counts(self) -> np.ndarray:
        """The number of occurrences of each dictionary entry in the block's training texts."""
        return unpack(self._row["word_counts"])

    def subwords(self, text_indices: np.ndarray, end_id: int) -> Iterator[Ragged]:
        """Yield the subword ids of the selected texts in batches, appending `end_id` to each text."""
        for start, end in portions(
            lengths_to_offsets(self.texts.lengths[text_indices]), WORD_BATCH_SIZE
        ):
            texts = self.texts.take(text_indices[start:end])
            yield self.spellings.take(texts.values).joined(texts.offsets).append(end_id)


def build_word_blocks(
    documents: DataFrame, held_out: Column, model_file: bytes, block_bytes: int
) -> DataFrame:
    """Encode documents as `BLOCK_SCHEMA` rows, tokenised with a SentencePiece model.

    Materialize the result before reading it more than once.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        for chunk, texts in iter_text_chunks(batches, block_bytes):
            words, offsets = split_words(texts)
            dictionary, word_indices = distinct_words(words)
            subword_ids = piece_codec(model_file).spell(dictionary)
            train_mask = np.repeat(
                ~chunk["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            arrays = {
                "text_words": np.diff(offsets),
                "stream": word_indices,
                "word_sizes": dictionary.lengths,
                "word_bytes": dictionary.values,
                "spelling_sizes": subword_ids.lengths,
                "spelling_ids": subword_ids.values,
                "word_counts": np.bincount(
                    word_indices[train_mask], minlength=len(dictionary)
                ),
            }
            yield pa.record_batch(
                {
                    "block": chunk["serial"][:1],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["doc_id"]
                    ),
                    "held_out": pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["held_out"]
                    ),
                    **{name: [pack(array)] for name, array in arrays.items()},
                }
            )

    extra_cols = (
        held_out.eqNullSafe(True).alias("held_out"),
        F.monotonically_increasing_id().alias("serial"),
    )
    prepared_df = select_id_and_text(documents, *extra_cols).withColumn(
        "text", F.make_valid_utf8("text")
    )
    return prepared_df.mapInArrow(encode_blocks, BLOCK_SCHEMA)


def _partition_dictionary(row: dict, num_buckets: int) -> pa.RecordBatch:
    """Hash-partition a block's dictionary, returning one row per non-empty bucket."""
    words = _unpack_ragged(row, "word_sizes", "word_bytes")
    bucket_ids = (
        np.fromiter(map(xxh32_intdigest, words.to_binary().to_numpy(False)), np.int64)
        % num_buckets
    )
    entries = np.argsort(bucket_ids, kind="stable").astype(np.int32)
    offsets = run_offsets(bucket_ids[entries])
    return pa.record_batch(
        {
            "bucket": bucket_ids[entries[offsets[:-1]]],
            "block": np.full(len(offsets) - 1, row["block"]),
            "entries": Ragged(entries, offsets).to_lists(),
            "counts": Ragged(
                unpack(row["word_counts"])[entries].astype(np.int32), offsets
            ).to_lists(),
            "words": words.take(entries).joined(offsets).to_binary().cast("binary"),
        }
    )


def _aggregate_bucket(shards: pa.Table) -> pa.Table:
    words, offsets = split_words(Ragged.of_texts(shards["words"].combine_chunks()))
    _, word_indices = distinct_words(words)
    totals = np.bincount(
        word_indices, Ragged.of_lists(shards["counts"].combine_chunks()).values
    ).astype(np.int64)
    return (
        shards.select(["bucket", "block", "entries"])
        .append_column("counts", Ragged(totals[word_indices], offsets).to_lists())
        .append_column("bucket_words", pa.repeat(np.count_nonzero(totals), len(shards)))
        .append_column("bucket_tokens", pa.repeat(totals.sum(), len(shards)))
    )


def compute_corpus_counts(blocks: DataFrame) -> DataFrame:
    """Count each block's dictionary entries across the training texts of all blocks.

    Entries are hashed into as many buckets as there are blocks, which keeps a bucket as small as one
    dictionary. Each output row holds the counts for one (bucket, block) pair, and repeats that bucket's
    distinct and total training word counts.
    """
    num_buckets = max(blocks.count(), 1)

    def partition_dictionaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_partition_dictionary(row, num_buckets) for row in iter_rows(batches))

    base_schema = "bucket long, block long, entries array<int>"
    output_schema = (
        f"{base_schema}, counts array<long>, bucket_words long, bucket_tokens long"
    )
    dictionaries_df = blocks.select("block", "word_sizes", "word_bytes", "word_counts")
    shards_df = dictionaries_df.mapInArrow(
        partition_dictionaries, f"{base_schema}, counts array<int>, words binary"
    )
    return shards_df.groupBy("bucket").applyInArrow(_aggregate_bucket, output_schema)


def counts_by_entry(block_counts: pa.Table) -> np.ndarray:
    """Convert one block's rows from `compute_corpus_counts` to an array of counts in dictionary order."""
    entries, entry_counts = (
        Ragged.of_lists(block_counts[name].combine_chunks())
        for name in ("entries", "counts")
    )
    counts = np.zeros(len(entries.values), np.int64)
    counts[entries.values] = entry_counts.values
    return counts
