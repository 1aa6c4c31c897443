"""Text quality classifier using boosted trees over document-level statistics.

Features are computed map-side, so the text itself is never shuffled. Scores depend only on the
text. Null text is treated as empty, and all statistics of an empty text are zero.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.llm.boosting import BoostingConfig, Forest, fit_forest
from tenura.llm.frames import bounded_sample, select_id_and_text, ship_library
from tenura.llm.ragged import Ragged, run_offsets
from tenura.llm.words import CHUNK_BYTES, split_before, distinct_words, split_words

QUALITY_THRESHOLD = 0.3
NEWLINE = ord("\n")
SENTENCE_TERMINATORS = b".!?"
PROSE_PUNCTUATION = b",;:'\"()-"
SYMBOLS = bytes(
    sorted(
        set(string.punctuation.encode()) - set(SENTENCE_TERMINATORS + PROSE_PUNCTUATION)
    )
)
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "exclamations": b"!?",
    "prose_marks": PROSE_PUNCTUATION,
    "symbols": SYMBOLS,
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *BYTE_CLASSES,
    *("bytes", "byte_entropy"),
    *("words", "word_length", "short_words", "long_words", "words_ending_in_symbol"),
    *("distinct_words", "top_word", "distinct_triples", "top_triple"),
    *("line_length", "distinct_lines", "lines_ending_a_sentence"),
)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _ngram_diversity(items: Ragged, span: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct n-gram ratio and the relative frequency of its top n-gram, for n = `span`."""
    row_idx = items.owners()
    num_ngrams = max(len(items.values) - span + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for shift in range(span):
        hashes = (
            hashes + items.values[shift : shift + num_ngrams].astype(np.uint64)
        ) * HASH_MULTIPLIER
    row_bits = len(items).bit_length()
    keys = row_idx[:num_ngrams].astype(np.uint64) << 64 - row_bits | hashes >> row_bits
    keys = np.sort(keys[row_idx[:num_ngrams] == row_idx[span - 1 :]])
    offsets = run_offsets(keys)
    ngram_row_idx = (keys[offsets[:-1]] >> 64 - row_bits).astype(np.int64)
    max_counts = np.zeros(len(items), np.int64)
    np.maximum.at(max_counts, ngram_row_idx, np.diff(offsets))
    total = items.lengths - span + 1
    return _safe_ratio(
        np.bincount(ngram_row_idx, minlength=len(items)), total
    ), _safe_ratio(max_counts, total)


def _byte_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    counts = np.bincount(
        texts.owners() * 256 + texts.values, minlength=256 * len(texts)
    )
    frequencies = _safe_ratio(counts.reshape(-1, 256), texts.lengths[:, None])
    return {
        **{
            name: frequencies[:, list(byte_values)].sum(axis=1)
            for name, byte_values in BYTE_CLASSES.items()
        },
        "bytes": texts.lengths,
        "byte_entropy": -(
            frequencies * np.log2(np.where(frequencies > 0, frequencies, 1))
        ).sum(axis=1),
    }


def _word_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts)
    word_ids = Ragged(distinct_words(words)[1], offsets)
    word_lengths = words.lengths - 1
    per_word = {
        "word_length": word_lengths,
        "short_words": word_lengths <= 3,
        "long_words": word_lengths >= 15,
        "words_ending_in_symbol": np.isin(
            words.values[words.offsets[1:] - 1], list(SYMBOLS)
        ),
    }
    return {
        **{
            name: _safe_ratio(Ragged(values, offsets).sums(), word_ids.lengths)
            for name, values in per_word.items()
        },
        **dict(zip(("distinct_words", "top_word"), _ngram_diversity(word_ids))),
        **dict(
            zip(("distinct_triples", "top_triple"), _ngram_diversity(word_ids, span=3))
        ),
        "words": word_ids.lengths,
    }


def _line_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    is_newline = texts.values == NEWLINE
    lines, offsets = split_before(texts, is_newline & ~np.roll(is_newline, 1))
    line_ids = Ragged(distinct_words(lines)[1], offsets)
    ends_sentence = np.isin(
        lines.values[lines.offsets[1:] - 1], list(SENTENCE_TERMINATORS)
    )
    return {
        "line_length": _safe_ratio(texts.lengths, line_ids.lengths),
        "distinct_lines": _ngram_diversity(line_ids)[0],
        "lines_ending_a_sentence": _safe_ratio(
            Ragged(ends_sentence, offsets).sums(), line_ids.lengths
        ),
    }


def compute_text_statistics(column: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in `STATISTICS`."""
    texts = Ragged.of_texts(column)
    features = np.zeros((len(column), len(STATISTICS)), np.float32)
    for start, end in texts.portions(CHUNK_BYTES):
        chunk = texts.slice(start, end)
        stats = (
            _byte_statistics(chunk) | _word_statistics(chunk) | _line_statistics(chunk)
        )
        features[start:end] = np.column_stack([stats[name] for name in STATISTICS])
    return features


def fit_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Train on at most `config.sample_rows` documents labelled in `labels_df` (doc_id, quality).

    Labels with a null id, no matching document, or a value other than 0 or 1 are ignored. Multiple
    labels for one id are averaged, and documents are deduplicated. With no training data, the model
    scores every text 0.5.
    """
    ship_library(docs_df.sparkSession)

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = compute_text_statistics(texts)
        return Ragged(
            features.ravel(), np.arange(len(features) + 1) * len(STATISTICS)
        ).to_lists()

    avg_labels_df = (
        labels_df.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    texts_df = select_id_and_text(docs_df)
    # Sample the ids first so that features are computed only for the sampled documents.
    sampled_df = bounded_sample(
        avg_labels_df.join(texts_df, "doc_id", "left_semi"), config.sample_rows
    )
    features_df = texts_df.join(F.broadcast(sampled_df), "doc_id").withColumn(
        "statistics", extract_features("text")
    )
    training_table = bounded_sample(
        features_df.drop("text").distinct(), config.sample_rows
    ).toArrow()
    features = Ragged.of_lists(
        training_table["statistics"].combine_chunks()
    ).values.astype(np.float64)
    return fit_forest(
        features.reshape(-1, len(STATISTICS)),
        training_table["label"].to_numpy(),
        config,
    )


def _quality_score_column(model: Forest) -> Column:
    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_text_statistics(texts)))

    return quality_score(F.col("text").cast("string"))


def score_quality(
    docs_df: DataFrame, model: Forest, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add `score` (the probability of good quality) and `predicted` (1 if score >= `threshold`, else 0).

    Every row is scored, including duplicates and rows with null fields. Existing `score` and
    `predicted` columns are overwritten.
    """
    ship_library(docs_df.sparkSession)
    scored_df = docs_df.withColumn("score", _quality_score_column(model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_documents_by_score(
    docs_df: DataFrame, model: Forest, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows with a quality score of at least `threshold`, leaving all columns unchanged."""
    ship_library(docs_df.sparkSession)
    return docs_df.filter(_quality_score_column(model) >= threshold)
