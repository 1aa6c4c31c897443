"""Test cube-method balanced sampling, and check source mixing against hand-computed targets."""

from collections import Counter

import numpy as np
import pytest

from tenura.llm import cube
from tenura.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from tenura.sources.literals import create_dataframe
from tests.llm.corpus import to_multiset, documents, edge_case_rows, tokenize
from tests.support import collect_by_key

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probs = rng.random(30)
    sizes = np.r_[rng.integers(0, 1000, 20), [7] * 10]
    trials = np.array([cube.run_flight_phase(probs, sizes, rng) for _ in range(1500)])
    assert trials.sum(axis=1) == pytest.approx(probs.sum())
    assert trials @ sizes == pytest.approx(probs @ sizes)
    assert max(len(cube.find_undecided(trial)) for trial in trials) == 2
    assert trials.mean(axis=0) == pytest.approx(probs, abs=0.05)


@pytest.mark.parametrize("units", [200, 2000])
def test_flight_phase_defers_small_units_to_landing_phase(units):
    rng = np.random.default_rng(1)
    sizes = np.r_[5000, rng.lognormal(5.5, 1, units - 1)].astype(int)
    probs = np.full(units, 0.4)
    size_errors = [
        abs(
            (
                cube.run_landing_phase(cube.run_flight_phase(probs, sizes, rng), sizes)
                - probs
            )
            @ sizes
        )
        for _ in range(20)
    ]
    assert max(size_errors) < np.median(sizes) / 10


def test_landing_phase_minimizes_size_error():
    assert cube.run_landing_phase(
        np.array([1, 0.7, 0, 0.3]), np.array([5, 100, 5, 60])
    ).tolist() == [1, 1, 0, 0]
    assert cube.run_landing_phase(np.array([0.9, 0.8]), np.zeros(2)).tolist() == [1, 1]


def test_plan_redistributes_capped_source_budget_and_stays_balanced(spark):
    # Of the 9,900-word budget, "c" is capped at 30, then "a" at 2,400; "B" and null split the rest equally.
    sizes = {"B": [2, 6, 16] * 300, "a": [8] * 100, "c": [10], None: [9, 12] * 90}
    texts = [
        ("w " * size, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    df = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(texts)], DOCUMENT_SCHEMA
    )
    weights_df = assign_round_robin_weights(df)
    assert collect_by_key(weights_df, "source", "weight") == {
        "B": 1,
        "a": 2,
        "c": 3,
        None: 1,
    }

    plan_rows = plan_mix(df, weights_df, cell_rows=32).collect()
    for source, target in {"B": 3735, "a": 2400, "c": 30, None: 3735}.items():
        source_rows, epochs = [
            row for row in plan_rows if texts[row.doc_id][1] == source
        ], target / sum(sizes[source])
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sum(sizes[source]), target)
        }
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(sizes[source]) / 2
        )
        assert (
            abs(sum(row.copies for row in source_rows) - epochs * len(source_rows)) < 2
        )
        assert all(abs(row.copies - epochs) < 1 for row in source_rows)
    assert to_multiset(
        plan_mix(df.repartition(1), weights_df, cell_rows=32)
    ) == Counter(map(tuple, plan_rows))


def test_mix_matches_plan_on_edge_cases(spark):
    rows = [
        (doc_id, text, ["web", None, "unlisted"][(doc_id or 0) % 3])
        for doc_id, text in edge_case_rows()
    ]
    weights_df = create_dataframe(
        spark, [("web", 1), (None, 1), ("absent", 5)], "source string, weight int"
    )
    df = documents(spark, rows, DOCUMENT_SCHEMA)
    plan_df = plan_mix(df, weights_df, share=1.5)
    assert to_multiset(plan_df.select("doc_id", "size")) == Counter(
        (doc_id, len(tokenize(text))) for doc_id, text, _ in rows
    )

    mixed_df = apply_mix(df, plan_df)
    assert (
        mixed_df.dtypes == df.dtypes
        and mixed_df.filter("source = 'unlisted'").isEmpty()
    )
    assert Counter(
        (row.doc_id, len(tokenize(row.text))) for row in mixed_df.collect()
    ) == Counter(
        (row.doc_id, row.size) for row in plan_df.collect() for _ in range(row.copies)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "blank"), (2, " ", "blank")]])
def test_mix_is_empty_when_corpus_has_no_words(spark, rows):
    df = documents(spark, rows, DOCUMENT_SCHEMA)
    plan_df = plan_mix(df, assign_round_robin_weights(df))
    assert [row[2:] for row in plan_df.collect()] == [(0, 0, 0.0, 0)] * len(rows)
    assert apply_mix(df, plan_df).collect() == []
