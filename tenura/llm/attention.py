"""A small causal self-attention language model over subword token ids, in NumPy.

A single attention layer with a learnt relative position bias predicts the class of the next token.
Token probabilities within a class come from corpus bigram counts. This factorisation keeps the
output layer small while the probabilities still sum to one over the whole vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from math import prod

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tenura.llm.ragged import Ragged, lengths_to_offsets, run_offsets
from tenura.llm.vocabulary import Vocabulary

# Logits are clipped to this magnitude, so softmax is safe in float32 without subtracting the maximum.
EXPONENT_LIMIT = 30.0
WARM_START_EMBEDDING_SCALE = 0.7
WARM_START_ATTENTION_SCALE = 0.1


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Scoring windows advance by `stride`; overlapping tokens serve only as context.

    Every token seen in training gets a dedicated embedding, unless `own_embeddings` sets a limit.
    """

    width: int = 16
    context: int = 16
    stride: int = 12
    classes: int = 64
    own_embeddings: int | None = None
    shared_embeddings: int = 32
    windows_per_step: int = 192


class ContextWindows:
    """Sliding context windows over EOS-terminated sequences. Every token is a target exactly once.

    Inputs are the targets shifted by one, so each sequence starts with EOS and never attends to another
    sequence. Positions past the end of a sequence are excluded as targets and hidden by the causal mask.
    """

    def __init__(
        self, sequences: Ragged, vocabulary: Vocabulary, context: int, stride: int
    ) -> None:
        padded = np.pad(
            sequences.values, (1, context), constant_values=vocabulary.end_id
        )
        self._inputs = sliding_window_view(vocabulary.rows.of_id.take(padded), context)
        self._targets = sliding_window_view(
            vocabulary.classes.take(padded[1:]), context
        )
        self.offsets = lengths_to_offsets(
            1 + np.maximum(sequences.lengths - context + stride - 1, 0) // stride
        )
        seq_ids = np.repeat(np.arange(len(sequences)), np.diff(self.offsets))
        shifts = (np.arange(len(seq_ids)) - self.offsets[seq_ids]) * stride
        self._starts = sequences.offsets[seq_ids] + shifts
        self._ends = sequences.lengths[seq_ids] - shifts
        self._overlaps = np.where(shifts > 0, context - stride, 0)
        self._positions = np.arange(context)

    def __len__(self) -> int:
        return len(self._starts)

    def batches(
        self, order: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (embedding indices, target classes, loss mask)."""
        for start in range(0, len(order), size):
            indices = order[start : start + size]
            positions = self._positions
            loss_mask = (positions >= self._overlaps[indices, None]) & (
                positions < self._ends[indices, None]
            )
            yield self._inputs[self._starts[indices]], self._targets[
                self._starts[indices]
            ], loss_mask


def _exponentiate(scores: np.ndarray) -> np.ndarray:
    return np.exp(
        np.clip(scores, -EXPONENT_LIMIT, EXPONENT_LIMIT, out=scores), out=scores
    )


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum along the last axis. For short rows, a matrix product is several times faster than a reduction."""
    width = matrix.shape[-1]
    return (matrix.reshape(-1, width) @ np.ones(width, matrix.dtype)).reshape(
        *matrix.shape[:-1], 1
    )


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    return np.ones(len(matrix), matrix.dtype) @ matrix.reshape(len(matrix), -1)


class Weights:
    """Named views into the flat parameter vector used to update, average and transfer weights."""

    def __init__(self, config: Architecture, flat: np.ndarray | None = None) -> None:
        width, num_classes = config.width, config.classes
        attention_shapes = [(width, width), (width, width), (config.context,)]
        num_embeddings = config.own_embeddings + config.shared_embeddings
        shapes = [
            (num_embeddings, width),
            *attention_shapes,
            (width, num_classes),
            (num_classes,),
        ]
        offsets = lengths_to_offsets([prod(shape) for shape in shapes])
        self.flat = np.zeros(offsets[-1], np.float32) if flat is None else flat
        views = map(np.reshape, np.split(self.flat, offsets[1:-1]), shapes)
        (
            self.embeddings,
            self.query_key,
            self.value,
            self.distance_bias,
            self.output,
            self.output_bias,
        ) = views


@dataclass(frozen=True)
class AttentionModel:
    """A language model defined by its architecture, vocabulary and flat weight vector."""

    shape: Architecture
    vocabulary: Vocabulary
    flat: np.ndarray

    @classmethod
    def untrained(
        cls, config: Architecture, vocabulary: Vocabulary, seed: int = 0
    ) -> "AttentionModel":
        """Initialise a model with random embeddings that predicts each class by its corpus frequency."""
        num_classes = len(vocabulary.class_log_shares)
        num_embeddings = len(vocabulary.rows)
        config = replace(
            config,
            classes=num_classes,
            own_embeddings=num_embeddings,
            shared_embeddings=0,
        )
        weights = Weights(config)
        rng = np.random.default_rng(seed)
        weights.embeddings[:] = rng.normal(0, 0.3, weights.embeddings.shape)
        weights.value[:] = rng.normal(0, config.width**-0.5, weights.value.shape)
        weights.distance_bias[:] = -0.5 * abs(np.arange(config.context) - 1)
        weights.output_bias[:] = vocabulary.class_log_shares
        return cls(config, vocabulary, weights.flat)

    def warmed(self) -> "AttentionModel":
        """Return a copy of this untrained model, warm-started from a PCA of the class log lifts.

        The principal components initialise the embeddings and output weights. This aligns the latent
        dimensions across tasks, so their weights can be averaged regardless of the number of tasks.
        """
        weights = Weights(self.shape, self.flat.copy())
        mass = self.vocabulary.rows.mass
        lifts = self.vocabulary.class_log_lifts
        lifts = lifts - lifts.mean(axis=1, keepdims=True)
        weights.output_bias += mass @ lifts
        lifts -= mass @ lifts
        _, singular_values, components = np.linalg.svd(
            lifts * np.sqrt(mass)[:, None], full_matrices=False
        )
        rank = min(self.shape.width, np.count_nonzero(singular_values > 1e-6))
        scales = singular_values[:rank] / WARM_START_EMBEDDING_SCALE
        weights.embeddings[: len(mass), :rank] = lifts @ components[:rank].T / scales
        weights.output[:rank] = components[:rank] * scales[:, None]
        weights.value *= WARM_START_ATTENTION_SCALE
        return replace(self, flat=weights.flat)

    def log10_probabilities(self, sequences: Ragged) -> np.ndarray:
        """Return the base-10 log probability of each sequence, including its EOS token."""
        config = self.shape
        layer = AttentionLayer(self.shape, self.flat)
        scores = [np.zeros(0)]
        windows = ContextWindows(
            sequences, self.vocabulary, config.context, config.stride
        )
        initial = windows.offsets[:-1]
        overlapping = np.delete(np.arange(len(windows)), windows.offsets[:-1])
        for indices, start in (
            (initial, 0),
            (overlapping, config.context - config.stride),
        ):
            for inputs, targets, loss_mask in windows.batches(
                indices, config.windows_per_step
            ):
                scores.append(
                    _row_sums(
                        layer.log_probabilities(inputs, targets, start) * loss_mask
                    ).ravel()
                )
        window_log_probs = np.empty(len(windows))
        window_log_probs[np.append(initial, overlapping)] = np.concatenate(scores)
        in_class_log_probs = Ragged(
            self.vocabulary.log_shares(sequences.values), sequences.offsets
        )
        return (
            Ragged(window_log_probs, windows.offsets).sums() + in_class_log_probs.sums()
        ) / np.log(10)


class AttentionLayer:
    """Runs the forward and backward passes over a batch of windows."""

    def __init__(self, config: Architecture, flat: np.ndarray) -> None:
        self._weights = Weights(config, flat)
        self._slopes = Weights(config, np.zeros_like(flat))
        distances = np.subtract.outer(
            np.arange(config.context), np.arange(config.context)
        )
        self._visible = (distances >= 0).astype(flat.dtype)
        self._distances = distances.clip(min=0)
        self.used_rows = np.zeros(0, np.int64)

    @cached_property
    def _cells(self) -> np.ndarray:
        return np.arange(self._weights.embeddings.size).reshape(
            self._weights.embeddings.shape
        )

    def _forward(self, inputs: np.ndarray, start: int = 0) -> tuple[np.ndarray, ...]:
        weights = self._weights
        embedded = weights.embeddings.take(inputs, axis=0)
        query_inputs = (
            weights.embeddings.take(inputs[:, start:], axis=0) if start else embedded
        )
        rows = query_inputs.reshape(-1, query_inputs.shape[-1])
        keys = np.ascontiguousarray(embedded.mT)
        queries = (rows @ weights.query_key).reshape(query_inputs.shape)
        attention = queries @ keys
        attention += weights.distance_bias[self._distances[start:]]
        _exponentiate(attention)
        attention *= self._visible[start:]
        attention *= 1 / _row_sums(attention)
        attended = (attention @ embedded).reshape(rows.shape)
        hidden = attended @ weights.value
        hidden += rows
        logits = hidden @ weights.output
        window_logits = logits.reshape(len(inputs), -1)
        window_logits += np.tile(weights.output_bias, query_inputs.shape[1])
        return (
            embedded,
            keys,
            queries,
            attention,
            attended,
            hidden,
            _exponentiate(logits),
        )

    def log_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray, start: int = 0
    ) -> np.ndarray:
        """Return each target class's natural log probability, or 0 for context positions before `start`."""
        exp_logits = self._forward(inputs, start)[-1]
        target_exp = exp_logits.take(
            np.arange(0, exp_logits.size, exp_logits.shape[1])
            + targets[:, start:].ravel()
        )
        log_probs = np.zeros(targets.shape, exp_logits.dtype)
        log_probs[:, start:] = np.log(
            target_exp / _row_sums(exp_logits).ravel()
        ).reshape(len(targets), -1)
        return log_probs

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the flat gradient of the masked mean loss. The next call overwrites the returned buffer."""
        weights, grads = self._weights, self._slopes
        embedded, keys, queries, attention, attended, hidden, d_logits = self._forward(
            inputs
        )
        rows = embedded.reshape(hidden.shape)
        scale = (loss_mask / loss_mask.sum()).astype(hidden.dtype).reshape(-1, 1)
        d_logits *= scale / _row_sums(d_logits)
        d_logits.ravel()[
            np.arange(0, d_logits.size, d_logits.shape[1]) + targets.ravel()
        ] -= scale.ravel()
        grads.output[:], grads.output_bias[:] = hidden.T @ d_logits, _column_sums(
            d_logits
        )

        d_rows = d_logits @ weights.output.T.copy()
        grads.value[:] = attended.T @ d_rows
        d_attended = (d_rows @ weights.value.T.copy()).reshape(embedded.shape)
        d_scores = d_attended @ keys
        d_scores -= _row_sums(d_scores * attention)
        d_scores *= attention
        grads.distance_bias[:] = np.bincount(
            self._distances.ravel(), _column_sums(d_scores)
        )

        d_queries = (d_scores @ embedded).reshape(rows.shape)
        grads.query_key[:] = rows.T @ d_queries
        d_rows += d_queries @ weights.query_key.T.copy()
        d_rows += (attention.mT @ d_attended).reshape(rows.shape)
        d_rows += (d_scores.mT @ queries).reshape(rows.shape)
        grads.embeddings[self.used_rows] = 0
        sorted_inputs = np.sort(inputs, axis=None)
        self.used_rows = sorted_inputs[run_offsets(sorted_inputs)[:-1]]
        np.add.at(
            grads.embeddings.ravel(),
            self._cells.take(inputs, axis=0).ravel(),
            d_rows.ravel(),
        )
        return grads.flat


class AdamTrainer:
    """Incrementally trains a copy of a model's weights with Adam.

    Each step updates only the embeddings used in its batch, so its cost does not grow with the vocabulary.
    """

    def __init__(self, model: AttentionModel, rate: float, seed: int) -> None:
        self.flat = model.flat.copy()
        self._model, self._layer, self._rate = (
            model,
            AttentionLayer(model.shape, self.flat),
            rate,
        )
        self._state = self.flat, np.zeros_like(self.flat), np.zeros_like(self.flat)
        self._embedded = Weights(model.shape, self.flat).embeddings.size
        self._steps = 0
        self._random = np.random.default_rng(seed)

    def learn(self, sequences: Ragged) -> None:
        """Train for one epoch on shuffled windows of the given sequences."""
        config = self._model.shape
        windows = ContextWindows(
            sequences, self._model.vocabulary, config.context, config.context
        )
        for batch in windows.batches(
            self._random.permutation(len(windows)), config.windows_per_step
        ):
            self._steps += 1
            vectors = (*self._state, self._layer.gradient(*batch))
            self._step(*(vector[self._embedded :] for vector in vectors))
            tables = [
                vector[: self._embedded].reshape(-1, config.width) for vector in vectors
            ]
            active_rows = [
                table.take(self._layer.used_rows, axis=0) for table in tables
            ]
            self._step(*active_rows)
            for table, rows in zip(tables[:-1], active_rows):
                table[self._layer.used_rows] = rows

    def _step(
        self,
        weights: np.ndarray,
        momentum: np.ndarray,
        variance: np.ndarray,
        raw_grad: np.ndarray,
    ):
        # The epsilon keeps the moments of zero-gradient weights from decaying into slow subnormal floats.
        grad = raw_grad + 1e-12
        momentum += 0.1 * (grad - momentum)
        variance += 0.01 * (grad * grad - variance)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        weights -= step_size * momentum / (np.sqrt(variance) + 1e-5)
