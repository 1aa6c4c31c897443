"""Tables that scale with the customer count are never broadcast, regardless of file size."""

import pytest

from tenura.operators.joins import join_one_to_one, look_up
from tenura.operators.merging import absent_from, update
from tests.support import executed_plan


@pytest.mark.parametrize(
    "join",
    [
        lambda df, stored_df: look_up(df.select("key"), stored_df, "key", False),
        lambda df, stored_df: join_one_to_one("key", df.select("key"), stored_df),
        lambda df, stored_df: absent_from(stored_df, df, ["key"]),
        lambda df, stored_df: update(stored_df, df, ["key"], ["name"]),
    ],
    ids=["look_up", "assemble", "absent_from", "update"],
)
def test_stored_table_joins_do_not_broadcast(spark, store, join):
    df = spark.range(100).selectExpr("id AS key", "string(id) AS name")
    stored_df = store.table("members").replace(df.filter("key < 50"))
    assert "Broadcast" not in executed_plan(join(df, stored_df))
