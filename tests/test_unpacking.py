"""Tests that packed records are unpacked with expressions that support codegen."""

from tenura.operators.cleaning import WIDE, deduplicate_records
from tests.support import assert_rows


def test_unpacking_avoids_interpreted_higher_order_functions(spark):
    df = spark.range(4).selectExpr(
        "id", *(f"if(id < 3, NULL, 'x') AS text_{n}" for n in range(WIDE))
    )
    deduplicated_df = deduplicate_records(df, df.columns[1:], "id")
    assert (
        "lambdafunction"
        not in deduplicated_df._jdf.queryExecution().analyzed().toString()
    )
    assert_rows(deduplicated_df, (*[None] * WIDE, 0, 3), (*["x"] * WIDE, 3, 1))
