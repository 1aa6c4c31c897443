"""Tests that one-to-one joins aggregate each input only once, after the shuffle."""

from tenura.operators.joins import join_one_to_one
from tests.support import assert_rows, executed_plan


def test_join_inputs_are_not_aggregated_before_shuffle(spark):
    base_df, features_df = (
        spark.range(2).selectExpr("string(id) AS key", f"string(id + {n}) c{n}")
        for n in (1, 2)
    )
    joined_df = join_one_to_one("key", base_df, features_df)
    plan_lines = executed_plan(joined_df).splitlines()
    shuffle_inputs = [
        child for line, child in zip(plan_lines, plan_lines[1:]) if "Exchange" in line
    ]
    assert len(shuffle_inputs) == 2 and not any(
        "Aggregate" in line for line in shuffle_inputs
    )
    assert_rows(joined_df, ("0", "1", "2"), ("1", "2", "3"))
