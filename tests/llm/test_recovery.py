"""Test that results are unchanged when an executor's shuffle output is lost and recomputed."""

from collections import Counter

import pytest

from tenura.llm import queries


def lose_shuffle_output(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "job",
    [
        queries.language_model_scores,
        queries.document_shards,
        queries.exact_neighbours,
        queries.simhash_groups,
        queries.source_mix,
        queries.approximate_neighbours,
    ],
)
def test_stage_recomputation_is_deterministic(spark, tiny_folder, job):
    result_df = job(spark, tiny_folder)
    expected = Counter(result_df.collect())
    lose_shuffle_output(spark)
    assert expected and Counter(result_df.collect()) == expected
