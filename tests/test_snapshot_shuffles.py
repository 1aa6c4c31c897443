"""Snapshot features aggregate each customer's values with few shuffles."""

from tenura.operators.grouping import compute_modes
from tenura.sources.literals import create_dataframe
from tests.support import assert_rows, executed_plan


def test_compute_modes_explodes_codes_after_last_shuffle(spark):
    codes = (
        [("a", "x")] * 3
        + [("b", "y"), ("b", "z")] * 2
        + [(None, "z")]
        + [(None, None)] * 5
    )
    rows = [*((1, *pair) for pair in codes), (2, None, None)]
    df = create_dataframe(spark, rows, "k int, p string, q string")
    modes_df = compute_modes(df, "k", ["p", "q"])
    assert_rows(modes_df, (1, "b", 2, "x", 3), (2, None, 0, None, 0))
    assert "Exchange" not in executed_plan(modes_df).partition("Generate")[0]
