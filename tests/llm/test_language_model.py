"""Test the attention model and text scoring against reference implementations."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tenura.llm import queries
from tenura.llm.attention import (
    Architecture,
    AttentionModel,
    AttentionLayer,
    AdamTrainer,
)
from tenura.llm.language_model import TrainingConfig, score_texts
from tenura.llm.pieces import piece_codec, read_piece_model
from tenura.llm.ragged import Ragged, lengths_to_offsets
from tenura.llm.vocabulary import Rows, Vocabulary
from tests.llm.corpus import documents, edge_case_rows, tokenize

ARCHITECTURE = Architecture(
    width=8,
    context=6,
    stride=4,
    classes=5,
    own_embeddings=7,
    shared_embeddings=2,
    windows_per_step=32,
)
IDS, END = 12, 0


def build_vocabulary(ids, vocab_size, architecture):
    counts = np.bincount(ids, minlength=vocab_size)
    begins_word = np.arange(vocab_size) % 2 == 0
    embedding_rows = Rows.of_counts(
        counts, begins_word, architecture.own_embeddings, architecture.shared_embeddings
    )
    pair_counts = np.bincount(
        embedding_rows.pairs(ids), minlength=len(embedding_rows) ** 2
    )
    return Vocabulary.of_pairs(embedding_rows, pair_counts, architecture.classes, END)


@pytest.fixture
def model_path():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture
def random_model():
    vocabulary = build_vocabulary(
        np.append(np.random.default_rng(0).integers(0, IDS - 1, 300), END),
        IDS,
        ARCHITECTURE,
    )
    model = AttentionModel.untrained(ARCHITECTURE, vocabulary)
    return replace(model, flat=np.random.default_rng(1).normal(0, 0.5, len(model.flat)))


def test_gradient_matches_finite_differences(random_model):
    rng = np.random.default_rng(2)
    architecture = random_model.shape
    params = random_model.flat
    inputs = rng.integers(0, 9, (3, 6))
    targets = rng.integers(0, architecture.classes, (3, 6))
    loss_mask = rng.random((3, 6)) < 0.7

    def compute_loss(weights):
        return (
            -AttentionLayer(architecture, weights)
            .log_probabilities(inputs, targets)[loss_mask]
            .mean()
        )

    expected = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in np.eye(len(params)) * 1e-6
    ]
    assert AttentionLayer(architecture, params).gradient(
        inputs, targets, loss_mask
    ) == pytest.approx(expected, abs=1e-7)


def test_windows_score_each_token_once_using_only_causal_context(random_model):
    vocabulary = random_model.vocabulary
    layer = AttentionLayer(random_model.shape, random_model.flat)

    def log_probability(context, target):
        inputs = np.pad(
            vocabulary.rows.of_id[context], (0, ARCHITECTURE.context - len(context))
        )
        class_log_probs = layer.log_probabilities(
            inputs[None], np.full((1, 6), vocabulary.classes[target])
        )
        return (
            class_log_probs[0, len(context) - 1]
            + vocabulary.log_shares([context[-1], target, END])[1]
        )

    def compute_reference_score(ids):
        starts = (max(position - 2, 0) // 4 * 4 for position in range(len(ids)))
        return sum(
            log_probability([END, *ids][start : i + 1], ids[i])
            for i, start in enumerate(starts)
        )

    sequences = [
        [*np.random.default_rng(size).integers(1, IDS, size), END]
        for size in (*range(12), 40)
    ]
    ragged = Ragged(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    expected = np.array(list(map(compute_reference_score, sequences))) / math.log(10)
    assert random_model.log10_probabilities(ragged) == pytest.approx(expected)
    for previous_id in range(IDS):
        probs = [
            math.exp(log_probability([END, 3, previous_id], target))
            for target in range(IDS)
        ]
        assert sum(probs) == pytest.approx(1)


def test_tokens_with_same_predecessors_share_a_class():
    rng = np.random.default_rng(4)
    first_ids = rng.choice([1, 2, 3], 3000)
    second_ids = rng.choice([4, 5, 6], 3000)
    ids = np.c_[first_ids, second_ids, np.full(3000, END)].ravel()
    classes = build_vocabulary(ids, 7, Architecture(classes=3)).classes
    assert (
        len(set(classes[1:4])) == len(set(classes[4:7])) == 1
        and classes[1] != classes[4]
    )


def test_within_class_probabilities_depend_on_previous_token():
    vocabulary = build_vocabulary(np.array([1, 2, END] * 8), 3, Architecture(classes=1))
    assert np.exp(vocabulary.log_shares([1, 2, END])) == pytest.approx(
        [(8 + 2 / 3) / 10] * 3
    )
    assert np.exp(vocabulary.log_shares([2, 1, END])) == pytest.approx(
        [(2 / 3) / 10] * 3
    )


def test_warm_start_captures_bigram_statistics():
    sequences = Ragged(np.array([1, 2, 3, END] * 500), np.arange(501) * 4)
    untrained = AttentionModel.untrained(
        ARCHITECTURE, build_vocabulary(sequences.values, 4, ARCHITECTURE)
    )
    assert untrained.log10_probabilities(sequences) == pytest.approx(
        [4 * math.log10(1 / 4)] * 500, abs=1e-4
    )
    assert untrained.warmed().log10_probabilities(sequences).min() > math.log10(0.8)


def test_attention_learns_dependencies_beyond_bigrams():
    pairs = np.random.default_rng(3).integers(1, 5, (8000, 2)) + [0, 4]
    ids = np.c_[pairs, pairs[:, 0] + 8, np.zeros(len(pairs), int)].ravel()
    sequences = Ragged(ids, np.arange(len(pairs) + 1) * 4)
    architecture = Architecture(windows_per_step=32)
    vocabulary = build_vocabulary(ids, 13, architecture)
    untrained = AttentionModel.untrained(architecture, vocabulary)
    trainer = AdamTrainer(untrained, rate=0.02, seed=0)
    trainer.learn(sequences)
    trained = replace(untrained, flat=trainer.flat)
    assert trained.log10_probabilities(sequences).mean() == pytest.approx(
        math.log10(1 / 16), abs=0.05
    )


def test_counts_and_base_scores_match_reference_on_edge_cases(spark, model_path):
    rows = edge_case_rows()
    train_rows = [
        (doc_id, text) for doc_id, text in rows if doc_id is None or doc_id % 3
    ]
    counts = Counter(
        token for _, text in train_rows for token in [*tokenize(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    tokenizer = SentencePieceProcessor(model_file=model_path)

    def build_expected_row(doc_id, text):
        tokens = [*tokenize(text), None]
        num_in_vocab = sum(token in counts for token in tokens)
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        return (
            doc_id,
            (doc_id, text) not in train_rows,
            len(tokens),
            num_in_vocab,
            counts.total(),
            round(base_score, 5),
        )

    small_block_config = TrainingConfig(block_bytes=900)
    actual = score_texts(
        documents(spark, rows), F.col("doc_id") % 3 == 0, model_path, small_block_config
    ).collect()
    assert Counter((*row[:5], round(row.base_score, 5)) for row in actual) == Counter(
        build_expected_row(*row) for row in rows
    )
    assert all(-math.inf < row.score < 0 for row in actual)
    longest_doc = max(actual, key=lambda row: row.n_tokens)
    assert (
        longest_doc.n_subwords
        == len(tokenizer.encode(" ".join(tokenize(rows[longest_doc.doc_id][1])))) + 1
    )


def single_token_words(tokenizer, count):
    words = (tokenizer.id_to_piece(token_id)[1:] for token_id in range(len(tokenizer)))
    candidates = sorted(
        {word for word in words if word.isascii() and word.isalpha() and word.islower()}
    )
    return [word for word in candidates if len(tokenizer.encode(word)) == 1][:count]


def test_distinguishes_rare_tokens_in_large_vocabulary(spark, model_path):
    # Build synthetic texts from words that each encode to a single token.
    a, b, c, d, *frequent_words = single_token_words(
        SentencePieceProcessor(model_file=model_path), 2504
    )
    assert len(frequent_words) == 2500
    texts = [
        f"{a} {b}",
        f"{c} {b}",
        *[f"{a} {b}", f"{c} {d}"] * 5,
        *[" ".join(frequent_words)] * 6,
    ]
    scores_df = score_texts(
        documents(spark, enumerate(texts)), F.col("doc_id") < 2, model_path
    )
    seen_bigram, unseen_bigram = (
        scores_df.filter("held_out").orderBy("doc_id").collect()
    )
    assert seen_bigram.score > unseen_bigram.score + 1


def test_distributed_bigram_scores_match_in_memory_reference(
    spark, model_path, monkeypatch
):
    monkeypatch.setattr("tenura.llm.pair_counts.PART_PAIRS", 300)
    tokenizer = SentencePieceProcessor(model_file=model_path)
    rng = np.random.default_rng(5)
    words = single_token_words(tokenizer, 50)
    eos_id = tokenizer.eos_id()
    architecture = Architecture()
    texts = [" ".join(rng.choice(words, size % 40)) for size in range(90)]
    sequences = [[*tokenizer.encode(text), eos_id] for text in texts]
    train_ids = np.concatenate(sequences[30:])
    begins_word = piece_codec(read_piece_model(model_path)).begins_word
    counts = np.bincount(train_ids, minlength=len(tokenizer))
    embedding_rows = Rows.of_counts(
        counts, begins_word, None, architecture.shared_embeddings
    )
    vocabulary = Vocabulary.of_pairs(
        embedding_rows,
        np.bincount(embedding_rows.pairs(train_ids)),
        architecture.classes,
        eos_id,
    )
    ragged = Ragged(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    expected = (
        AttentionModel.untrained(architecture, vocabulary)
        .warmed()
        .log10_probabilities(ragged)
    )

    zero_lr_config = TrainingConfig(phases=((1.0, 0.0),), block_bytes=900)
    scores_df = score_texts(
        documents(spark, enumerate(texts)),
        F.col("doc_id") < 30,
        model_path,
        zero_lr_config,
    )
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(
        expected, rel=1e-5
    )


def held_out_score_per_subword(scores_df):
    return (
        scores_df.filter("held_out")
        .selectExpr("sum(score) / sum(n_subwords)")
        .first()[0]
    )


def test_training_improves_held_out_scores(spark, sample_folder, model_path):
    corpus_df = queries.read_table(spark, sample_folder, "documents").repartition(3)
    counts_only_df = score_texts(
        corpus_df, queries.in_fold(1), model_path, TrainingConfig(phases=())
    )
    assert (
        held_out_score_per_subword(
            score_texts(corpus_df, queries.in_fold(1), model_path)
        )
        > held_out_score_per_subword(counts_only_df) + 0.2
    )


def test_training_on_many_partitions_improves_on_warm_start(
    spark, sample_folder, model_path
):
    corpus_df = queries.read_table(spark, sample_folder, "documents").repartition(16)
    warm_start_df = score_texts(
        corpus_df, queries.in_fold(1), model_path, TrainingConfig(phases=((1.0, 0.0),))
    )
    assert held_out_score_per_subword(
        score_texts(corpus_df, queries.in_fold(1), model_path)
    ) > held_out_score_per_subword(warm_start_df)


def test_token_probabilities_are_uniform_without_training_data(spark, model_path):
    assert score_texts(documents(spark, []), F.lit(False), model_path).collect() == []
    [row] = score_texts(
        documents(spark, [(1, None)]), F.lit(True), model_path
    ).collect()
    assert tuple(row) == pytest.approx((1, True, 1, 0, 0, 0.0, -math.log10(32_000), 1))
