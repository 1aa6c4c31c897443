"""Test generic operators against brute-force results on skewed and degenerate data."""

import math
import random
import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tenura.errors import DataCheckError, MissingInputError
from tenura.functions.expressions import with_expressions
from tenura.operators.checks import validate_and_count_classes, require_columns
from tenura.operators.cleaning import normalise_column_names
from tenura.operators.concurrency import run_concurrently
from tenura.operators.grouping import compute_modes, top_n_per_key
from tenura.operators.joins import fits_broadcast, salted_semi_join
from tenura.operators.merging import next_surrogate_keys, upsert
from tenura.operators.ordering import add_row_numbers, running_totals
from tenura.operators.quantiles import exact_quantiles
from tenura.operators.summaries import correlations, summary_reports
from tenura.sources.literals import create_dataframe
from tests.support import executed_plan, collect_by_key, collect_rows

FRACTIONS = [0, 0.01, 0.2, 0.25, 0.5, 0.6, 0.99, 1]


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = np.random.default_rng(1)
    columns = {
        "spread": rng.normal(0, 1e4, 3000),
        "hot": np.where(rng.random(3000) < 0.4, 7.0, rng.lognormal(2, 3, 3000)),
        "crowded": 1e9 + rng.integers(0, 500, 3000) * 2.0**-22,
        "extreme": rng.choice([-1, 1], 3000) * 10.0 ** rng.uniform(-30, 300, 3000),
    }
    rows = zip(*(values.tolist() for values in columns.values()))
    df = create_dataframe(spark, rows, ", ".join(f"{name} double" for name in columns))
    for name, actual in exact_quantiles(df, list(columns), FRACTIONS).items():
        assert actual == pytest.approx(
            np.quantile(columns[name], FRACTIONS), rel=1e-11, abs=0
        )
        assert actual[4] == np.median(columns[name])


def test_quantiles_ignore_null_and_nan(spark):
    rows = [
        (None, 4.0, 0.0, 1),
        (math.nan, None, -0.0, 2),
        (None, math.nan, math.inf, 4),
    ]
    df = create_dataframe(
        spark, rows, "blank double, single double, endless double, whole int"
    )
    assert exact_quantiles(df, df.columns, [0.5, 0.75]) == {
        "blank": [None, None],
        "single": [4.0, 4.0],
        "endless": [0.0, math.inf],
        "whole": [2.0, 3.0],
    }


def test_quantiles_support_frequency_weights(spark):
    df = create_dataframe(spark, [(1.0, 3), (2.0, 1), (10.0, 4)], "value double, n int")
    expected = np.quantile([1, 1, 1, 2, 10, 10, 10, 10], FRACTIONS)
    assert exact_quantiles(df, ["value"], FRACTIONS, "n")["value"] == pytest.approx(
        expected
    )


def test_running_totals_span_partitions_and_reset_per_key(spark, many_slices):
    rng = random.Random(2)
    rows = [(rng.choice("aaab"), position, rng.randrange(5)) for position in range(600)]
    df = create_dataframe(spark, rows, "key string, place int, amount int")
    actual = collect_by_key(
        running_totals(df, [F.desc("place")], {"run": "amount"}, ["key"]), "place"
    )
    for key in "ab":
        key_rows = [row for row in reversed(rows) if row[0] == key]
        sums = list(accumulate(amount for _, _, amount in key_rows))
        assert [actual[position]["run"] for _, position, _ in key_rows] == sums
        assert {actual[position]["run_final"] for _, position, _ in key_rows} == {
            sums[-1]
        }


def test_row_numbers_have_no_gaps_when_most_rows_tie(spark, many_slices):
    rows = [(1.0 if i % 4 else i / 1000, str(i)) for i in range(500)]
    df = create_dataframe(spark, rows, "score double, name string")
    ranks = collect_by_key(
        add_row_numbers(df, [F.desc("score"), F.asc("name")], "rank"), "rank", "name"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert ranks == {rank: name for rank, (_, name) in enumerate(sorted_rows, 1)}


def test_mode_breaks_ties_lexicographically_and_ignores_null(spark):
    rows = [
        ("tie", "13"),
        ("tie", "109"),
        ("none", None),
        ("few", None),
        ("few", None),
        ("few", "z"),
    ]
    modes_df = compute_modes(
        create_dataframe(spark, rows, "key string, code string"), "key", ["code"]
    )
    assert sorted(map(tuple, modes_df.collect())) == [
        ("few", "z", 1),
        ("none", None, 0),
        ("tie", "109", 2),
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = with_expressions(spark.range(100), key="id % 3")
    plan = executed_plan(top_n_per_key(df, ["key"], "id DESC", 2, "rank"))
    assert "Partial" in plan[plan.index("Exchange") :]


def test_salted_semi_join_returns_exactly_the_matching_rows(spark):
    df = with_expressions(
        spark.range(3000), key="CASE WHEN id < 2000 THEN 0 WHEN id > 2001 THEN id END"
    )
    keys_df = create_dataframe(
        spark, [(0,), (0,), (2500,), (None,), (9999,)], "key bigint"
    )
    matched_df = salted_semi_join(df, keys_df, "key", "id")
    assert sorted(row.id for row in matched_df.collect()) == [*range(2000), 2500]


def test_broadcast_check_uses_actual_data_size(spark):
    df = create_dataframe(
        spark, [("a", "x" * 5000), ("b", None)], "code string, label string"
    )
    assert fits_broadcast(df, 6000)
    assert not fits_broadcast(df, 5000)


def test_upsert_overwrites_listed_columns_even_with_null(spark):
    schema = "key int, listed string, other string"
    stored_df = create_dataframe(
        spark, [(1, "old", "old"), (2, "old", None), (3, "old", "old")], schema
    )
    incoming_df = create_dataframe(
        spark, [(1, None, "new"), (2, "new", "new"), (4, None, None)], schema
    )
    merged_df = upsert(stored_df, incoming_df, ["key"], ["listed"])
    expected = {(1, None, "old"), (2, "new", None), (3, "old", "old"), (4, None, None)}
    assert set(map(tuple, merged_df.collect())) == expected
    assert sorted(
        upsert(merged_df, incoming_df, ["key"], ["listed"]).collect()
    ) == sorted(merged_df.collect())


@pytest.mark.parametrize("keys", [(1, 1), (1, None)])
def test_upsert_rejects_duplicate_and_null_keys(spark, keys):
    incoming_df = create_dataframe(
        spark, [(key, "x") for key in keys], "key int, value string"
    )
    with pytest.raises(PySparkException, match="null or repeated key"):
        upsert(incoming_df.limit(0), incoming_df, ["key"], ["value"]).collect()


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    def generate_keys(num_partitions):
        keyed_df = with_expressions(
            spark.range(500).repartition(num_partitions),
            key=next_surrogate_keys(["id"], 40, 16),
        )
        return collect_by_key(keyed_df, "key", "id")

    assert min(generate_keys(1)) > 40
    assert generate_keys(1) == generate_keys(7)


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1.0, 2.0, 5.0),
        (2.0, None, 6.0),
        (3.0, 7.0, 5.0),
        (5.0, 4.0, 5.0),
        (None, 9.0, 5.0),
    ]
    df = create_dataframe(spark, rows, "a double, b double, c double")
    actual = collect_by_key(correlations(df, [("a", "b"), ("c", "b")]), "feature_a")
    assert actual["a"]["complete_rows"] == 3
    assert actual["a"]["correlation"] == pytest.approx(
        np.corrcoef([1, 3, 5], [2, 7, 4])[0, 1]
    )
    assert (actual["c"]["complete_rows"], actual["c"]["correlation"]) == (4, None)
    assert correlations(df.limit(0), [("a", "b")]).collect() == [("a", "b", 0, None)]


@pytest.mark.parametrize("size", [0, 50])
def test_multiple_summaries_are_computed_in_one_pass(spark, size):
    reports = summary_reports(
        spark.range(size), all=[{"n": "count(*)"}], odd=[{"n": "count_if(id % 2 = 1)"}]
    )
    assert (collect_rows(reports["all"]), collect_rows(reports["odd"])) == (
        [{"n": size}],
        [{"n": size // 2}],
    )


def test_column_names_are_normalised(spark):
    assert normalise_column_names(spark.range(1).toDF(" Risk-Level A/B ")).columns == [
        "risk_level_a_b"
    ]


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(MissingInputError, match="sample lacks required columns: a, b"):
        require_columns(spark.range(1), ["a", "id", "b"], "sample")


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        ((None, 0), "null key"),
        (("a", 0), "repeated key"),
        (("b", 2), "other"),
        (("b", None), "other"),
    ],
)
def test_invalid_keys_and_labels_are_rejected(spark, row, complaint):
    df = create_dataframe(spark, [("a", 1), row], "key string, label int")
    with pytest.raises(DataCheckError, match=complaint):
        validate_and_count_classes(df, "key", "label", "sample")


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1 / 0, lambda: finished.append(spark.range(5).count()))
    assert finished == [5]


def test_correlation_codegen_stays_within_jit_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = (
        session.range(9)
        .selectExpr(*(f"nullif(id, {n}) AS c{n}" for n in range(12)))
        .repartition(2)
    )
    correlations_df = correlations(df, [(a, b) for a in df.columns for b in df.columns])
    codegen_output = session._jvm.PythonSQLUtils.explainString(
        correlations_df._jdf.queryExecution(), "codegen"
    )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
        <= 8000
    )
    assert [row.correlation for row in correlations_df.collect()] == pytest.approx(
        [1] * 144
    )
