"""Test boosted trees against a reference traversal and the quality classifier on held-out data."""

import numpy as np
import pyarrow as pa
import pytest

from tenura.llm import queries
from tenura.llm.boosting import BoostingConfig, fit_forest
from tenura.llm.frames import bounded_sample
from tenura.llm.quality import (
    STATISTICS,
    fit_quality_model,
    filter_documents_by_score,
    score_quality,
    compute_text_statistics,
)
from tenura.sources.literals import create_dataframe
from tests.llm.corpus import to_multiset, documents, edge_case_rows, generate_text
from tests.support import evaluate_expression, collect_by_key

LABEL_SCHEMA = "doc_id long, quality int"


def test_forest_learns_xor_and_numpy_sql_and_reference_predictions_match(spark):
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.5)).astype(float)
    forest = fit_forest(rows[:2000], labels[:2000], BoostingConfig(trees=20))
    probs = forest.probabilities(rows[2000:])
    assert ((probs > 0.5) == labels[2000:]).mean() > 0.98

    def predict_row(row):
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + 1 + (row[features[node]] > thresholds[node])
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    sample_rows = rows[2000:2050].tolist()
    assert probs[:50] == pytest.approx(list(map(predict_row, sample_rows)))
    assert probs[:50] == pytest.approx(
        evaluate_expression(
            spark, forest.probability_sql("x"), sample_rows, "array<double>"
        )
    )


def test_text_statistics_are_independent_of_adjacent_rows():
    text = "Buy buy now!\nbuy buy now!\n42 ###"
    batch_stats = compute_text_statistics(
        pa.array(["buy buy\n", text, None, "", "\nbuy"])
    )
    actual = dict(zip(STATISTICS, batch_stats[1]))
    expected = {
        "bytes": 32,
        "words": 8,
        "upper_case": 1 / 32,
        "symbols": 3 / 32,
        "word_length": 25 / 8,
        "distinct_words": 4 / 8,
        "top_word": 4 / 8,
        "distinct_triples": 5 / 6,
        "top_triple": 2 / 6,
        "words_ending_in_symbol": 1 / 8,
        "lines_ending_a_sentence": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert (
        not batch_stats[2:4].any()
        and (compute_text_statistics(pa.array([text]))[0] == batch_stats[1]).all()
    )


def test_held_out_documents_are_classified_correctly(spark, sample_folder):
    scores = collect_by_key(queries.quality_scores(spark, sample_folder), "doc_id")
    labels = collect_by_key(
        queries.read_table(spark, sample_folder, "labels"), "doc_id", "quality"
    )
    is_correct = [
        scores[doc_id]["predicted"] == label
        for doc_id, label in labels.items()
        if scores[doc_id]["held_out"]
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97
    for row in scores.values():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)


def test_scores_edge_cases_and_filters_spam(spark):
    clean_rows = [(100 + n, generate_text(n, 50 + n)) for n in range(40)]
    spam_rows = [(200 + n, "$$$ WIN!! " * (20 + n)) for n in range(40)]
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id, _ in clean_rows[:30] + spam_rows[:30]
    ] + [(100, 1), (None, 0), (1, None), (2, 7)]
    df = documents(spark, edge_case_rows() + clean_rows + spam_rows)
    model = fit_quality_model(df, create_dataframe(spark, labels, LABEL_SCHEMA))

    scored_df = score_quality(df, model)
    assert to_multiset(scored_df.select("doc_id", "text")) == to_multiset(
        df.select("doc_id", "text")
    )
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == df.count()
    assert (
        scored_df.filter("coalesce(text, '') = ''").select("score").distinct().count()
        == 1
    )
    filtered_df = filter_documents_by_score(df, model)
    assert filtered_df.schema == df.schema
    assert set(collect_by_key(filtered_df.filter("doc_id >= 100"), "doc_id")) == {
        doc_id for doc_id, _ in clean_rows
    }


def test_empty_training_set_yields_neutral_score(spark):
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, create_dataframe(spark, [], LABEL_SCHEMA))
    assert score_quality(empty_df, model).collect() == []
    assert score_quality(documents(spark, [(1, "text")]), model).first().score == 0.5


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, num_partitions), 100).collect()
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 100 and 2000 < np.mean(first) < 3000
