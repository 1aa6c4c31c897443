"""Text scoring with a self-attention language model trained on the input corpus.

Corpus bigram counts determine the model's output classes and initial weights. Training is data
parallel and runs for one epoch. In each phase, all tasks start from the same weights and train on
their own partitions, and the resulting weights are averaged in Spark. A word unigram model with
exact corpus counts provides a baseline score for each text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.llm.attention import Architecture, AttentionModel, AdamTrainer
from tenura.llm.frames import iter_rows, ship_library, get_shuffle_partitions
from tenura.llm.pair_counts import CorpusPairs, get_block_pairs
from tenura.llm.pieces import piece_codec, read_piece_model
from tenura.llm.ragged import Ragged
from tenura.llm.vocabulary import SMOOTHING, Rows, Vocabulary
from tenura.llm.word_blocks import (
    BLOCK_BYTES,
    WordBlock,
    compute_corpus_counts,
    counts_by_entry,
    build_word_blocks,
)
from tenura.sources.scratch import materialize

ENCODED_TEXT_COLUMNS = (
    "held_out",
    "text_words",
    "stream",
    "spelling_sizes",
    "spelling_ids",
)
GOLDEN_RATIO = (5**0.5 - 1) / 2
VECTOR_CHUNKS = 32
SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double, n_subwords long"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training schedule. Each phase is (cumulative fraction of texts, learning rate)."""

    shape: Architecture = Architecture()
    phases: tuple[tuple[float, float], ...] = ((0.1, 0.03), (0.4, 0.015), (1.0, 0.005))
    seed: int = 0
    block_bytes: int = BLOCK_BYTES


@dataclass(frozen=True)
class _TokenTotals:
    """End-of-text, total and distinct token counts for the training set."""

    ends: int
    tokens: int
    distinct: int


def _sum_over_tasks(
    blocks: DataFrame,
    partition_fn: Callable[[Iterator[WordBlock]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply `partition_fn` to each partition's blocks and sum the resulting vectors in chunks."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(map(WordBlock, iter_rows(batches)))
        if vector.any():
            chunks = np.array_split(vector, VECTOR_CHUNKS)
            yield pa.record_batch({"part": range(VECTOR_CHUNKS), "values": chunks})

    def sum_chunks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            Ragged.of_lists(batch["values"]).values.reshape(len(batch), -1)
            for batch in batches
        )
        yield pa.record_batch(
            {
                "part": [key[0]],
                "values": [sum(matrix.sum(axis=0) for matrix in matrices)],
            }
        )

    schema = "part long, values array<double>"
    summed = (
        blocks.mapInArrow(scatter, schema)
        .groupBy("part")
        .applyInArrow(sum_chunks, schema)
        .toArrow()
    )
    sorted_chunks = summed.sort_by("part")["values"].combine_chunks()
    return Ragged.of_lists(sorted_chunks).values if len(summed) else np.zeros(size)


def _aggregate_counts(
    blocks: DataFrame, count_fn: Callable[[WordBlock, np.ndarray], None], size: int
) -> np.ndarray:
    """Accumulate `size` counters over all blocks with `count_fn`. Only nonzero counters are shuffled."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int64)
        for row in iter_rows(batches):
            count_fn(WordBlock(row), counters)
        nonzero = np.flatnonzero(counters)
        yield pa.record_batch({"counter": nonzero, "uses": counters[nonzero]})

    partial_counts = blocks.mapInArrow(count_partition, "counter long, uses long")
    summed = (
        partial_counts.groupBy("counter").agg(F.sum("uses").alias("uses")).toArrow()
    )
    totals = np.zeros(size)
    totals[summed["counter"].to_numpy()] = summed["uses"].to_numpy()
    return totals


def _build_vocabulary(
    blocks: DataFrame, model_bytes: bytes, architecture: Architecture
) -> tuple[Vocabulary, CorpusPairs, int]:
    """Return the training set's vocabulary, bigram counts and number of texts."""
    codec = piece_codec(model_bytes)
    end_id = codec.end_id

    def count_ids(block: WordBlock, counters: np.ndarray) -> None:
        occurrences = np.repeat(
            block.word_counts.astype(np.int64), block.spellings.lengths
        )
        np.add.at(counters, block.spellings.values, occurrences)
        counters[end_id] += np.count_nonzero(~block.held_out)

    dictionaries = blocks.select(
        "held_out", "spelling_sizes", "spelling_ids", "word_counts"
    )
    id_counts = _aggregate_counts(dictionaries, count_ids, codec.size)
    rows = Rows.of_counts(
        id_counts,
        codec.begins_word,
        architecture.own_embeddings,
        architecture.shared_embeddings,
    )
    pairs = CorpusPairs.of_blocks(
        blocks.select("block", *ENCODED_TEXT_COLUMNS), rows, end_id
    )
    return (
        Vocabulary.of_sums(rows, pairs, architecture.classes, end_id),
        pairs,
        int(id_counts[end_id]),
    )


def _train_phase(
    blocks: DataFrame,
    model: AttentionModel,
    start: float,
    end: float,
    learning_rate: float,
    seed: int,
) -> AttentionModel:
    """Train on the [start, end) fraction of the texts and average the task models, weighted by token count."""

    def train_partition(partition_blocks: Iterator[WordBlock]) -> np.ndarray:
        trainer = AdamTrainer(model, learning_rate, seed)
        num_tokens = 0
        for block in partition_blocks:
            train_idx = np.flatnonzero(~block.held_out)
            positions = np.arange(len(train_idx)) * GOLDEN_RATIO % 1
            for texts in block.subwords(
                train_idx[(positions >= start) & (positions < end)],
                model.vocabulary.end_id,
            ):
                trainer.learn(texts)
                num_tokens += len(texts.values)
        return num_tokens * np.append(trainer.flat, 1.0)

    total = _sum_over_tasks(
        blocks.select(*ENCODED_TEXT_COLUMNS), train_partition, len(model.flat) + 1
    )
    return (
        replace(model, flat=(total[:-1] / total[-1]).astype(np.float32))
        if total[-1]
        else model
    )


def _train_model(
    blocks: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> AttentionModel:
    """Warm-start the model and run all training phases. With no phases, return it untrained."""
    untrained = AttentionModel.untrained(config.shape, vocabulary, config.seed)
    start = 0.0
    model = untrained.warmed() if config.phases else untrained
    for end, learning_rate in config.phases:
        model = _train_phase(blocks, model, start, end, learning_rate, config.seed)
        start = end
    return model


def _score_block(
    block_table: pa.Table,
    lookups: pa.Table,
    model: AttentionModel,
    totals: _TokenTotals,
    pair_buckets: int,
) -> pa.Table:
    word_counts, pair_counts = (
        lookups.filter(lookups[name].is_valid()) for name in ("counts", "pair_counts")
    )
    block = WordBlock(block_table.to_pylist()[0])
    counts = np.append(counts_by_entry(word_counts), totals.ends)
    pairs = get_block_pairs(
        block, model.vocabulary.rows, model.vocabulary.end_id, pair_buckets, pair_counts
    )
    model = replace(model, vocabulary=replace(model.vocabulary, pairs=pairs))
    tokens = Ragged(block.texts.values.astype(np.int32), block.texts.offsets).append(
        len(counts) - 1
    )
    unigram_probs = (counts + SMOOTHING) / (
        totals.tokens + SMOOTHING * (totals.distinct + 1)
    )
    subword_batches = block.subwords(np.arange(len(tokens)), model.vocabulary.end_id)
    scores, subword_counts = zip(
        *((model.log10_probabilities(ids), ids.lengths) for ids in subword_batches)
    )

    def sum_per_text(entry_values: np.ndarray) -> np.ndarray:
        return Ragged(entry_values.take(tokens.values), tokens.offsets).sums()

    return pa.table(
        {
            "doc_id": block_table["doc_ids"][0].values,
            "held_out": block.held_out,
            "n_tokens": tokens.lengths,
            "n_known": sum_per_text(counts > 0).astype(np.int64),
            "train_tokens": np.full(len(tokens), totals.tokens),
            "base_score": sum_per_text(np.log10(unigram_probs)),
            "score": np.concatenate(scores),
            "n_subwords": np.concatenate(subword_counts),
        }
    )


def score_texts(
    documents: DataFrame,
    held_out: Column,
    model_path: str,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the documents where `held_out` is not true, then score every document.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. The tokens are the words plus one
    end-of-text token. The result has one row per document, with:

    - `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (N, the training token count);
    - `base_score`: the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) for counts c and V distinct tokens;
    - `score`: the attention model's log10 probability of the `n_subwords` ids, including end-of-text,
      produced by encoding the words with the SentencePiece model at `model_path`.

    A null or empty text contains only the end-of-text token, and texts are never truncated. Duplicate
    rows are counted and scored separately, null ids pass through, and other columns are ignored. With
    no training text, all subword ids are equally likely. The trained weights vary slightly with input
    partitioning; counts and base scores do not.
    """
    spark = documents.sparkSession
    model_bytes = read_piece_model(model_path)
    ship_library(spark)
    blocks = materialize(
        build_word_blocks(documents, held_out, model_bytes, config.block_bytes)
    )
    counts = materialize(compute_corpus_counts(blocks))
    buckets = counts.select("bucket", "bucket_words", "bucket_tokens").distinct()
    distinct_words, word_tokens = (
        buckets.agg(F.sum("bucket_words"), F.sum("bucket_tokens")).fillna(0).first()
    )
    vocabulary, pairs, end_tokens = _build_vocabulary(blocks, model_bytes, config.shape)
    totals = _TokenTotals(
        end_tokens, word_tokens + end_tokens, distinct_words + (end_tokens > 0)
    )
    model = _train_model(blocks, vocabulary, config)
    pair_buckets = pairs.buckets

    def score_block(block_table: pa.Table, lookups: pa.Table) -> pa.Table:
        return _score_block(block_table, lookups, model, totals, pair_buckets)

    # Blocks are small but expensive to score, so set the partition count to prevent AQE coalescing.
    num_partitions = get_shuffle_partitions(spark)
    encoded_df = blocks.select("block", "doc_ids", *ENCODED_TEXT_COLUMNS).repartition(
        num_partitions, "block"
    )
    lookup_df = counts.select("block", "entries", "counts").unionByName(
        pairs.answers, allowMissingColumns=True
    )
    lookup_df = lookup_df.repartition(num_partitions, "block")
    return (
        encoded_df.groupBy("block")
        .cogroup(lookup_df.groupBy("block"))
        .applyInArrow(score_block, SCORES_SCHEMA)
    )
